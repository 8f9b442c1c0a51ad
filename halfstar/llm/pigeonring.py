"""Connect 64-bit fingerprints within Hamming distance t using the pigeonring principle.

Based on Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search" (2018).
The bits are split into a ring of m = 2t + 1 segments. Any two fingerprints within distance t have a
chain of consecutive segments whose first n segments differ in at most n * t / m bits, for every n.
The first two segments must therefore match exactly, so they serve as the bucket key. Within a
bucket, longer chain prefixes prune candidate pairs before the full distance is computed.

All fingerprints in an oversized bucket match on its key segments, so the principle can be applied
recursively to a ring of the remaining bits. This splits the bucket without losing any edges.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    posexplode,
)

from halfstar.operators.frames import union_all
from halfstar.operators.joins import FactTable, LookupTable
from halfstar.session import get_shuffle_partitions
from halfstar.storage.scratch import materialize, materialize_with_metrics

# Masks are signed to match Spark's longs, so the most significant bit has the value -2**63.
BIT_VALUES = [*(1 << bit for bit in range(63)), -(1 << 63)]
WHOLE_RING = -1
CELL_ROWS = 250_000


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges ``a, b`` between distinct ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance``. Each task
    emits at most one edge per input fingerprint, regardless of how many pairs match.
    """

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("bucket")
        fingerprints, node_ids = np.unique(
            cell["fingerprint"].to_numpy(), return_inverse=True
        )
        parents = np.arange(len(fingerprints))
        for left, right in _find_close_pairs(cell, max_distance):
            _union(parents, node_ids[left], node_ids[right])
        component_min = fingerprints[_find(parents, np.arange(len(fingerprints)))]
        return pa.table({"a": fingerprints, "b": component_min}).filter(
            fingerprints != component_min
        )

    n_bucketed_rows = fingerprints_df.count() * (2 * max_distance + 1)
    n_cells = max(
        get_shuffle_partitions(fingerprints_df.sparkSession),
        n_bucketed_rows // CELL_ROWS,
    )
    bucketed_df = assign_bounded_buckets(fingerprints_df, max_distance, bucket_size)
    by_cell = bucketed_df.withColumn("cell", pmod("bucket", lit(n_cells))).groupBy(
        "cell"
    )
    return by_cell.applyInArrow(find_cell_edges, "a long, b long")


def chain_prefixes(ring: int, start: int, max_distance: int) -> list[tuple[int, int]]:
    """Return the bitmask and maximum allowed Hamming distance for each prefix of a chain.

    The first entry is the longest prefix that must match exactly. The last covers the whole ring.
    """
    bits = [bit for bit in BIT_VALUES if ring & bit]
    n_segments = 2 * max_distance + 1
    boundaries = [n * len(bits) // n_segments for n in range(n_segments + 1)]
    segments = [sum(bits[low:high]) for low, high in itertools.pairwise(boundaries)]
    masks = itertools.accumulate(segments[start:] + segments[:start])
    prefixes = [
        (mask, n * max_distance // n_segments) for n, mask in enumerate(masks, 1)
    ]
    return prefixes[1:] or prefixes


def assign_bounded_buckets(
    fingerprints_df: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Assign each ``fingerprint`` one ``bucket`` per chain, keyed by ``ring`` and ``start``."""
    pending_df = fingerprints_df.select(
        "fingerprint", lit(WHOLE_RING).cast("long").alias("ring")
    )
    rings, finalized_dfs = [WHOLE_RING], []
    should_split = (col("count") > bucket_size) & (bit_count("rest") > 2 * max_distance)
    while True:
        chains = posexplode(_remaining_bit_masks(rings, max_distance)).alias(
            "start", "rest"
        )
        bucket = expr("xxhash64(ring, start, fingerprint & ~rest)")
        bucketed_df = pending_df.select("*", chains).withColumn("bucket", bucket)
        oversized_df = (
            bucketed_df.groupBy("bucket", "rest").count().filter(should_split)
        )
        oversized_df, metrics = materialize_with_metrics(
            oversized_df, rings=collect_set("rest")
        )
        if not (rings := metrics["rings"]):
            return union_all([*finalized_dfs, bucketed_df]).drop("rest")
        fact_table = FactTable(bucketed_df)
        oversized_keys_df = oversized_df.select("bucket")
        finalized_dfs.append(
            fact_table.join(LookupTable(oversized_keys_df, ["bucket"], "left_anti"))
        )
        pending_df = fact_table.join(
            LookupTable(oversized_keys_df, ["bucket"], "left_semi")
        )
        pending_df = materialize(
            pending_df.selectExpr("fingerprint", "rest AS ring").distinct()
        )


def _remaining_bit_masks(rings: Sequence[int], max_distance: int) -> Column:
    """Return, for each chain of a row's ``ring``, a mask of the bits outside the bucket key."""
    map_entries = []
    for ring in rings:
        starts = range(2 * max_distance + 1)
        remaining_masks = (
            ring & ~chain_prefixes(ring, start, max_distance)[0][0] for start in starts
        )
        map_entries.append(
            f"{ring}L, array({', '.join(f'{mask}L' for mask in remaining_masks)})"
        )
    return expr(f"map({', '.join(map_entries)})[ring]")


def _find_close_pairs(
    cell: pa.Table, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs within ``max_distance``, one batch per row offset.

    ``cell`` must be sorted by bucket.
    """
    fingerprints = cell["fingerprint"].to_numpy()
    buckets = cell["bucket"].to_numpy()
    rings, ring_indices = np.unique(cell["ring"].to_numpy(), return_inverse=True)
    starts = range(2 * max_distance + 1)
    chain_indices = ring_indices * len(starts) + cell["start"].to_numpy()
    prefixes = [
        chain_prefixes(r, start, max_distance)
        for r in rings.tolist()
        for start in starts
    ]
    masks, thresholds = np.array(prefixes).T
    bucket_ends = buckets.searchsorted(buckets, "right")
    rows = np.arange(len(cell))
    for offset in range(1, (bucket_ends - rows).max()):
        left = rows = rows[rows + offset < bucket_ends[rows]]
        for mask, threshold in zip(masks[1:-1], thresholds[1:-1, 0]):
            diff_bits = (fingerprints[left] ^ fingerprints[left + offset]) & mask[
                chain_indices[left]
            ]
            left = left[np.bitwise_count(diff_bits.view(np.uint64)) <= threshold]
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        left = left[np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance]
        yield left, left + offset


def _union(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of each pair of nodes in a union-find forest."""
    while len(a):
        a, b = _find(parents, a), _find(parents, b)
        a, b = np.maximum(a, b)[a != b], np.minimum(a, b)[a != b]
        np.minimum.at(parents, a, b)


def _find(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(roots, ancestors := parents[roots]):
        parents[nodes] = roots = ancestors
    return roots
