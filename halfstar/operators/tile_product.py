"""NumPy kernels that compute the product for one tile of the user-movie matrix inside Spark tasks.

The shards of a split tile first count their pairs by hash, as in Park, Chen and Yu, "An Effective
Hash-Based Algorithm for Mining Association Rules" (1995). A pair's hash consists of a bucket
(``ballot``) and a code within that bucket. Each shard emits a partial count (``votes``): its
fraction of the users that the pair requires, scaled to ``ENOUGH_VOTES`` and rounded up. Counts of
colliding pairs are summed, so the candidates may have false positives but never false negatives.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from halfstar.operators.packed import Arrays, from_steps, pack, to_steps, unpack

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOMENTS = ("n", "x", "y", "xx", "yy", "xy")
MOMENTS_SCHEMA = (
    "movie_a BIGINT, movie_b BIGINT, n_busy BIGINT, "
    "n BIGINT, x DOUBLE, y DOUBLE, xx DOUBLE, yy DOUBLE, xy DOUBLE"
)
SEGMENTS_SCHEMA = "group INT, block INT, length BIGINT, squares BIGINT, partners ARRAY<INT>, packed BINARY"
PARTIAL_COUNTS_SCHEMA = (
    "tile INT, shard BIGINT, ballot BIGINT, codes BINARY, votes BINARY"
)
CANDIDATES_SCHEMA = "tile INT, shard BIGINT, candidates ARRAY<BIGINT>"
PRODUCTS_PER_STEP = 200_000
PRODUCTS_PER_VOTE = 2_000_000
ENOUGH_VOTES, CODE_BITS = 255, 32
# The multipliers of the SplitMix64 hash.
HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class _SparseBlock(NamedTuple):
    """A sparse matrix whose entries are sorted by user and then by movie."""

    movie_ids: np.ndarray
    busy_bits: np.ndarray
    lengths: np.ndarray
    movie: np.ndarray
    rating: np.ndarray

    @classmethod
    def of(
        cls, segments: Sequence[Arrays], user_masks: Sequence[np.ndarray]
    ) -> _SparseBlock:
        """Build a block from segments, keeping only the users selected by ``user_masks``."""
        ids = [from_steps(segment["movie_steps"]) for segment in segments]
        movie_ids = np.sort(pa.chunked_array(ids).unique().to_numpy())
        busy_bits = np.zeros(len(movie_ids), np.int32)
        chunks = []
        for segment, segment_movie_ids, user_mask in zip(segments, ids, user_masks):
            movie_idx = movie_ids.searchsorted(segment_movie_ids).astype(np.int32)
            busy_bits[movie_idx] = segment["busy_bits"]
            lengths = segment["lengths"].astype(np.int32)
            entry_idx = np.flatnonzero(np.repeat(user_mask, lengths))
            movie = segment["movie"][entry_idx]
            rating = segment["rating"][entry_idx]
            chunks.append(
                (lengths[user_mask], movie_idx[movie], segment["stars"][rating])
            )
        return cls(movie_ids, busy_bits, *map(np.concatenate, zip(*chunks)))


class _MoviePairs(NamedTuple):
    """Distinct pairs of movies ``a`` and ``b``.

    For each product, ``i`` and ``j`` index the left and right entries and ``pair`` the movie pair.
    """

    a: np.ndarray
    b: np.ndarray
    n_busy: np.ndarray
    n: np.ndarray
    pair: np.ndarray
    i: np.ndarray
    j: np.ndarray

    def hashes(self, n_buckets: int) -> np.ndarray:
        """Hash each pair, with its bucket in the high bits and its code in the low bits."""
        mixed = self.a.astype(np.uint64) * HASH_MULTIPLIERS[0] + self.b.astype(
            np.uint64
        )
        for multiplier in HASH_MULTIPLIERS[1:]:
            mixed = (mixed ^ mixed >> 30) * multiplier
        return ((mixed ^ mixed >> 31) % (n_buckets << CODE_BITS)).astype(np.int64)


class _Tile:
    """Two blocks with the same users. A diagonal tile uses the same block on both sides."""

    def __init__(self, segments: pa.Table):
        self.min_common, self.ballots = (
            segments[n][0].as_py() for n in ("min_common", "ballots")
        )
        left_segments, right_segments = [], []
        for row in np.argsort(segments["group"].to_numpy()).tolist():
            side = left_segments if segments["is_left"][row].as_py() else right_segments
            side.append(unpack(segments["packed"][row]))
        if right_segments:
            user_masks = [
                (a["lengths"] > 0) & (b["lengths"] > 0)
                for a, b in zip(left_segments, right_segments)
            ]
            self.left = _SparseBlock.of(left_segments, user_masks)
            self.right = _SparseBlock.of(right_segments, user_masks)
        else:
            self.left = self.right = _SparseBlock.of(
                left_segments, [a["lengths"] > 1 for a in left_segments]
            )
        # Each left entry pairs with a contiguous run of the same user's right entries. On the
        # diagonal, the run includes only the entries after it.
        self.run_end = np.repeat(
            np.cumsum(self.right.lengths, dtype=np.int32), self.left.lengths
        )
        if right_segments:
            self.run_length = np.repeat(self.right.lengths, self.left.lengths)
        else:
            self.run_length = self.run_end - np.arange(
                1, len(self.run_end) + 1, dtype=np.int32
            )

    def steps(self, batch_size: int) -> Iterator[_MoviePairs]:
        """Yield all pairs in batches of about ``batch_size`` products.

        A left movie is never split across batches.
        """
        batch_ids = (
            np.cumsum(np.bincount(self.left.movie, self.run_length)) // batch_size
        )
        order = np.argsort(self.left.movie, kind="stable")
        starts = np.flatnonzero(np.diff(batch_ids[self.left.movie[order]])) + 1
        return map(self._pairs, np.split(order, starts))

    def moments(self, pairs: _MoviePairs, mask: np.ndarray) -> pa.RecordBatch:
        """Compute the moments of the pairs selected by ``mask``."""
        product_mask = mask[pairs.pair]
        n_pairs = mask.sum()
        pair_idx = (np.cumsum(mask) - 1)[pairs.pair[product_mask]]
        x = self.left.rating[pairs.i[product_mask]]
        y = self.right.rating[pairs.j[product_mask]]
        sums = [
            np.bincount(pair_idx, v, n_pairs).astype(float)
            for v in (x, y, x * x, y * y, x * y)
        ]
        columns = [
            pairs.a[mask],
            pairs.b[mask],
            pairs.n_busy[mask],
            pairs.n[mask],
            *sums,
        ]
        return pa.record_batch(columns, ["movie_a", "movie_b", "n_busy", *MOMENTS])

    def _pairs(self, entries: np.ndarray) -> _MoviePairs:
        left = self.left
        right = self.right
        lengths = self.run_length[entries]
        i = np.repeat(entries, lengths)
        j = np.repeat(self.run_end[entries] - np.cumsum(lengths), lengths) + np.arange(
            len(i)
        )
        pair_keys = (
            left.movie[i].astype(np.int64) * len(right.movie_ids) + right.movie[j]
        )
        pair_keys, pair_idx, n = np.unique(
            pair_keys, return_inverse=True, return_counts=True
        )
        a, b = np.divmod(pair_keys, len(right.movie_ids))
        n_busy = np.bitwise_count(left.busy_bits[a] & right.busy_bits[b]).astype(
            np.int64
        )
        return _MoviePairs(
            left.movie_ids[a], right.movie_ids[b], n_busy, n, pair_idx, i, j
        )


def packed_segments(group: pa.Table) -> pa.Table:
    """Pack a group of users into one row per block, dropping users with fewer than two ratings.

    Every row packs ``lengths`` for the same users. ``length`` is their sum and ``squares`` is
    their sum of squares.
    """
    group = group.sort_by([("user_id", "ascending"), ("movie_id", "ascending")])
    columns = ("user_id", "block", "movie_id", "rating", "busy_bits")
    user_id, block, movie_id, rating, busy_bits = (
        group[name].to_numpy() for name in columns
    )
    _, counts = np.unique(user_id, return_counts=True)
    eligible_rows = np.flatnonzero(np.repeat(counts > 1, counts))
    counts = counts[counts > 1]
    user_idx = np.repeat(np.arange(len(counts)), counts)
    block = block[eligible_rows]
    block_ids = np.flatnonzero(np.bincount(block)).tolist()
    sizes = []
    squares = []
    packed = []
    for block_id in block_ids:
        block_rows = np.flatnonzero(block == block_id)
        rows = eligible_rows[block_rows]
        lengths = np.bincount(user_idx[block_rows], minlength=len(counts))
        ids, first_idx, movie_idx = np.unique(
            movie_id[rows], return_index=True, return_inverse=True
        )
        rating_values, rating_idx = np.unique(rating[rows], return_inverse=True)
        movie_arrays = {
            "movie_steps": to_steps(ids),
            "busy_bits": busy_bits[rows[first_idx]],
        }
        packed.append(
            pack(
                **movie_arrays,
                stars=rating_values,
                lengths=lengths,
                movie=movie_idx,
                rating=rating_idx,
            )
        )
        sizes.append(len(rows))
        squares.append(lengths @ lengths)
    return pa.table(
        {
            "group": pa.repeat(group["group"][0], len(block_ids)),
            "block": pa.array(block_ids, pa.int32()),
            "length": pa.array(sizes, pa.int64()),
            "squares": pa.array(squares, pa.int64()),
            "partners": pa.array([block_ids] * len(block_ids), pa.list_(pa.int32())),
            "packed": pa.array(packed, pa.binary()),
        }
    )


def tile_votes(
    key: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's partial pair counts (``votes``) and hash ``codes``, packed by hash bucket."""
    tile = _Tile(pa.Table.from_batches(batches))
    for pairs in filter(lambda pairs: len(pairs.n), tile.steps(PRODUCTS_PER_VOTE)):
        scaled_counts = -(-ENOUGH_VOTES * pairs.n // (tile.min_common - pairs.n_busy))
        encoded = np.sort(
            pairs.hashes(tile.ballots) << 8 | np.minimum(scaled_counts, ENOUGH_VOTES)
        )
        buckets, starts = np.unique(encoded >> (8 + CODE_BITS), return_index=True)
        fields = {
            "codes": (encoded >> 8).astype(np.uint32),
            "votes": encoded.astype(np.uint8),
        }
        packed = {
            name: list(map(bytes, np.split(x, starts[1:])))
            for name, x in fields.items()
        }
        key_columns = {
            name: pa.repeat(x, len(buckets)) for name, x in zip(("tile", "shard"), key)
        }
        yield pa.record_batch({**key_columns, "ballot": buckets, **packed})


def elected(ballot: pa.Table) -> pa.Table:
    """Sum a hash bucket's partial counts and return each row's hashes that reach the threshold."""
    codes, partial_counts = (ballot[name].to_pylist() for name in ("codes", "votes"))
    unique_codes, code_idx = np.unique(
        np.frombuffer(b"".join(codes), np.uint32), return_inverse=True
    )
    is_frequent = (
        np.bincount(code_idx, np.frombuffer(b"".join(partial_counts), np.uint8))
        >= ENOUGH_VOTES
    )
    hashes = unique_codes.astype(np.int64) | ballot["ballot"][0].as_py() << CODE_BITS
    idx_by_row = np.split(
        code_idx, np.cumsum([len(row) for row in partial_counts])[:-1]
    )
    candidates = pa.array(
        [hashes[idx[is_frequent[idx]]] for idx in idx_by_row], pa.list_(pa.int64())
    )
    return ballot.select(["tile", "shard"]).append_column("candidates", candidates)


def tile_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute rating counts and sums for each movie pair with at least ``min_common`` common users.

    ``n_busy`` counts the heavy users that are handled separately. They count toward the threshold
    but are excluded from the sums. A shard of a split tile cannot evaluate the threshold locally,
    so it filters on the ``candidates`` rows in its input instead.
    """
    rows = pa.Table.from_batches(batches)
    tile = _Tile(
        rows.filter(rows["is_left"].is_valid()) if rows["is_left"].null_count else rows
    )
    if tile.ballots:
        candidates = np.append(
            np.unique(pc.list_flatten(rows["candidates"])), 2**63 - 1
        )
    for pairs in tile.steps(PRODUCTS_PER_STEP):
        if tile.ballots:
            hashes = pairs.hashes(tile.ballots)
            yield tile.moments(
                pairs, candidates[candidates.searchsorted(hashes)] == hashes
            )
        else:
            yield tile.moments(pairs, pairs.n + pairs.n_busy >= tile.min_common)
