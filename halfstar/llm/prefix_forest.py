"""Approximate nearest neighbour search by cosine similarity, using an LSH forest.

Based on Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005).
Each tree is a sorted array of 64-bit random hyperplane hashes, so rows that share a prefix are
contiguous. No training is required.

One global tree covers all rows and is materialized. It is range-partitioned into shards, and each
query is routed only to the shards likely to contain a neighbour. The other trees are local to a
shard, whose task builds them once and streams its queries through them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists

from halfstar.llm.prefix_routing import HASH_BITS, RoutingTree, rescale_rows
from halfstar.llm.texts import positions_within_runs
from halfstar.llm.vectors import (
    QUERY_BLOCK_SIZE,
    SearchFunction,
    select_finite_vectors,
    embeddings_to_matrix,
    deduplicate_vectors,
    rank_top_k,
    search_shards,
)
from halfstar.storage.scratch import materialize, tidies_up

ALL_BITS = np.uint64(2**HASH_BITS - 1)
QUERY_BATCH_SIZE = 1024
PROBE_ROWS = 2048


@tidies_up
def approximate_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    trees: int = 256,
    rows_per_tree: int = 32,
    shard_rows: int = 32_768,
    block_queries: int = QUERY_BLOCK_SIZE,
    miss_chance: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id, rank, vec_id`` and the exact ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Increasing ``trees``
    or ``rows_per_tree`` improves recall at the cost of run time. The defaults give over 90% recall
    even on unclustered 64-dimensional vectors; clustered data needs far fewer trees.

    Each query first probes the rows around its own hash. The kth best cosine from that probe bounds
    the angle to its neighbours, and the query skips shards whose combined probability of containing
    a neighbour is at most ``miss_chance``.

    A query never matches its own id, and ties are broken by the smaller id. Null ids are excluded,
    as are vectors that are null, empty, zero or contain a null or non-finite component. Duplicate
    ids are deduplicated, keeping the smallest vector. Vectors of different dimensions are never
    compared. An empty input returns no rows.
    """

    def build_probe_search(shard: pa.Table) -> SearchFunction:
        scorer = _CosineScorer(shard, k)
        hashes = shard["string"].to_numpy()
        sort_order = np.argsort(hashes, kind="stable")

        def search(block: pa.Table) -> list[tuple]:
            positions = (
                hashes[sort_order].searchsorted(block["string"]) - PROBE_ROWS // 2
            )
            starts = positions.clip(0, max(len(sort_order) - PROBE_ROWS, 0))
            return scorer.best(
                block, (sort_order[start : start + PROBE_ROWS] for start in starts)
            )

        return search

    def build_forest_search(shard: pa.Table) -> SearchFunction:
        scorer = _CosineScorer(shard, k)
        min_candidates = max(rows_per_tree, k + 1)
        forest = PrefixForest(scorer.points, trees, seed)
        return lambda block: scorer.best(
            block, forest.candidates(_to_scaled_matrix(block), min_candidates)
        )

    tree = RoutingTree.of(_get_nonzero_vectors(rows), shard_rows, seed)
    queries = materialize(tree.with_home(_get_nonzero_vectors(queries)))
    probe_df = search_shards(
        tree.rows, queries, tree.shards, build_probe_search, pa.float64(), block_queries
    )
    kth_cosine_df = (
        rank_top_k(probe_df, k)
        .filter(col("rank") == k)
        .selectExpr("query_id vec_id", "score cosine")
    )
    routed_df = tree.visits(
        materialize(queries.join(kth_cosine_df, "vec_id", "left")), miss_chance
    )
    matches_df = search_shards(
        tree.rows,
        routed_df,
        tree.shards,
        build_forest_search,
        pa.float64(),
        block_queries,
    )
    return rank_top_k(matches_df, k)


class _CosineScorer:
    """Computes exact cosine similarities between queries and their candidate rows in a shard."""

    def __init__(self, shard: pa.Table, k: int):
        self.ids = shard["vec_id"].to_numpy()
        self.points = _to_scaled_matrix(shard)
        self.k = k
        self.lengths = np.linalg.norm(self.points, axis=1)

    def best(
        self, block: pa.Table, candidate_lists: Iterable[np.ndarray]
    ) -> list[tuple]:
        results, ids = [], self.ids
        for query_id, query, candidates in zip(
            block["vec_id"].to_pylist(), _to_scaled_matrix(block), candidate_lists
        ):
            candidates = candidates[ids[candidates] != query_id]
            # Unlike matmul, einsum sums every row in the same order, so identical rows tie exactly.
            dot_products = np.einsum(
                "ij,j->i", self.points.take(candidates, axis=0), query
            )
            cosines = dot_products / (self.lengths[candidates] * np.linalg.norm(query))
            results += [
                (query_id, ids[candidates[i]], cosines[i])
                for i in _top_k_indices(cosines, self.k)
            ]
        return results


class PrefixForest:
    """In-memory LSH forest. Each tree stores the sorted hashes and the point index of each hash."""

    def __init__(self, points: np.ndarray, trees: int, seed: int):
        shape = (trees, points.shape[1], HASH_BITS)
        self.planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        self.strings = self._hash(points)
        self.members = np.empty(self.strings.shape, np.min_scalar_type(len(points)))
        for hashes, point_indices in zip(self.strings, self.members):
            point_indices[:] = np.argsort(hashes)
            hashes[:] = hashes[point_indices]

    def candidates(
        self, queries: np.ndarray, min_candidates: int
    ) -> Iterator[np.ndarray]:
        """For each query, yield the sorted union of the candidate point indices from all trees."""
        num_trees, num_points = self.strings.shape
        for batch_start in range(0, len(queries), QUERY_BATCH_SIZE):
            query_hashes = self._hash(
                queries[batch_start : batch_start + QUERY_BATCH_SIZE]
            )
            lows, highs = self._ascend(query_hashes, min(min_candidates, num_points))
            for starts, counts in zip(
                lows.T + num_points * np.arange(num_trees), (highs - lows).T
            ):
                is_candidate = np.zeros(num_points, bool)
                is_candidate[
                    self.members.take(
                        np.repeat(starts, counts) + positions_within_runs(counts)
                    )
                ] = True
                yield np.flatnonzero(is_candidate)

    def _hash(self, points: np.ndarray) -> np.ndarray:
        points = points.astype(np.float32)
        hashes = np.empty((len(self.planes), len(points)), np.uint64)
        for tree, planes in enumerate(self.planes):
            hashes[tree] = np.packbits(points @ planes > 0).view(">u8")
        return hashes

    def _ascend(
        self, query_hashes: np.ndarray, min_candidates: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, per tree and query, the range of points that share the query's final prefix.

        A binary search finds the longest prefix match in each tree. Starting from the longest of
        those, all trees shorten the prefix in lockstep until half of them have ``min_candidates``
        points. Counting per tree prevents a chance collision with many duplicates in a single tree
        from ending the search early.
        """
        lows = np.stack(
            [
                tree.searchsorted(hashes)
                for tree, hashes in zip(self.strings, query_hashes)
            ]
        )
        highs = lows.copy()
        active = np.arange(query_hashes.shape[1])
        while len(active):
            hashes = query_hashes[:, active]
            differences = np.minimum(
                self._difference(hashes, lows[:, active] - 1),
                self._difference(hashes, highs[:, active]),
            )
            suffix_masks = _smear_bits_right(differences.min(axis=0))
            for tree, has_match in enumerate(differences <= suffix_masks):
                upper_bounds = hashes[tree, has_match] | suffix_masks[has_match]
                masks = suffix_masks[has_match]
                lows[tree, active[has_match]] = self.strings[tree].searchsorted(
                    upper_bounds ^ masks
                )
                highs[tree, active[has_match]] = self.strings[tree].searchsorted(
                    upper_bounds, "right"
                )
            has_enough = highs[:, active] - lows[:, active] >= min_candidates
            active = active[has_enough.mean(axis=0) < 0.5]
        return lows, highs

    def _difference(
        self, query_hashes: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        clipped = positions.clip(0, self.strings.shape[1] - 1)
        differing_bits = (
            np.take_along_axis(self.strings, clipped, axis=1) ^ query_hashes
        )
        return np.where(clipped == positions, differing_bits, ALL_BITS)


def _smear_bits_right(bits: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits | bits >> shift
    return bits


def _get_nonzero_vectors(df: DataFrame) -> DataFrame:
    return deduplicate_vectors(
        select_finite_vectors(df).filter(exists("embedding", lambda x: x != 0))
    )


def _to_scaled_matrix(vectors: pa.Table) -> np.ndarray:
    return rescale_rows(embeddings_to_matrix(vectors))


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    top_indices = np.flatnonzero(scores >= threshold)
    return top_indices[np.argsort(-scores[top_indices], kind="stable")[:k]]
