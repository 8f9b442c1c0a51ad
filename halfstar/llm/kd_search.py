"""Exact top-k search by integer inner product, with one KD-tree per shard.

Based on Friedman, Bentley and Finkel (1977), with the best-first traversal of Hjaltason and Samet
(1999). Each query first searches its home shard. Its kth score there is then used as a pruning
threshold in all other shards, which skip the nodes and rows that cannot beat it.

A node's inner products use int64 when no sum can overflow, and Python's arbitrary-precision
integers otherwise. A vector with very large components therefore slows down only the nodes that
contain it.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    format_string,
    lit,
    pmod,
    raise_error,
    sequence,
    struct,
    xxhash64,
)

from halfstar.llm.vectors import (
    QUERY_BLOCK_SIZE,
    SearchFunction,
    select_finite_vectors,
    embeddings_to_matrix,
    deduplicate_vectors,
    rank_top_k,
    search_shards,
)
from halfstar.storage.scratch import materialize, materialize_with_metrics, tidies_up

# A distance is (-score, id), so smaller is better and the id breaks ties.
Distance = tuple[float, float]
UNBOUNDED: Distance = (math.inf, math.inf)
LONG_LIMIT = 2**63
# Scores passed between tasks are clipped to this limit, so long overflow remains detectable.
SCORE_LIMIT = 2**64
SCORE_TYPE = pa.decimal128(20, 0)


@tidies_up
def exact_top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = 1.0,
    leaf_rows: int = 512,
    shard_rows: int = 16_384,
    block_queries: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is
    quantised to floor(scale * x), so scores are exact integers.

    A query never matches its own id, and ties are broken by the smaller id. Rows are dropped if
    the id is null or the vector is null, empty or has a null or non-finite component. All other
    vectors are searched regardless of magnitude; an error is raised only if a returned score
    overflows a long. Duplicate ids are deduplicated, keeping the vector that sorts first. Vectors
    of different dimensions are never compared. An empty input returns no rows.
    """

    def build_index(shard: pa.Table) -> SearchFunction:
        tree = build_tree(
            shard["vec_id"].to_numpy(),
            _quantise(embeddings_to_matrix(shard), scale),
            leaf_rows,
        )

        def search(block: pa.Table) -> list[tuple]:
            matches = []
            vectors = _quantise(embeddings_to_matrix(block), scale)
            for query, vector in zip(
                block.select(["vec_id", "kth"]).to_pylist(), vectors
            ):
                query_id, kth = query["vec_id"], query["kth"]
                limit = (-int(kth["score"]), kth["vec_id"]) if kth else UNBOUNDED
                for cost, vec_id in find_nearest_neighbours(
                    tree, vector, k, query_id, limit
                ):
                    matches.append(
                        (query_id, vec_id, max(-SCORE_LIMIT, min(-cost, SCORE_LIMIT)))
                    )
            return matches

        return search

    def run_probes(probes: DataFrame) -> DataFrame:
        sharded_rows = rows.withColumn("shard", home_shard)
        return search_shards(
            sharded_rows, probes, n_shards, build_index, SCORE_TYPE, block_queries
        )

    rows, metrics = materialize_with_metrics(
        deduplicate_vectors(select_finite_vectors(rows)), n=count("*")
    )
    queries = materialize(deduplicate_vectors(select_finite_vectors(queries)))
    n_shards = max(-(-metrics["n"] // shard_rows), 1)
    home_shard = pmod(xxhash64("vec_id"), lit(n_shards)).cast("int")
    null_kth = lit(None).cast("struct<score: long, vec_id: long>")
    home_matches = materialize(
        run_probes(queries.withColumns({"shard": home_shard, "kth": null_kth}))
    )

    kth = rank_top_k(home_matches, k).filter(col("rank") == k)
    kth = kth.select(
        col("query_id").alias("vec_id"), struct("score", "vec_id").alias("kth")
    )
    all_shards = explode(sequence(lit(0), lit(n_shards - 1)))
    probes = queries.join(kth, "vec_id", "left").withColumn("shard", all_shards)
    other_matches = run_probes(probes.filter(col("shard") != home_shard))
    return rank_top_k(home_matches.union(other_matches), k).withColumn(
        "score", _score_as_long()
    )


@dataclass(frozen=True)
class KDNode:
    """A KD-tree node with the minimum bounding box of its points.

    An internal node stores two children in ``halves``; a leaf stores ``ids`` and ``points``.
    ``reach`` is the largest absolute component of any point in the node.
    """

    low: np.ndarray
    high: np.ndarray
    reach: int
    least_id: int
    halves: tuple[KDNode, ...] = ()
    ids: np.ndarray | None = None
    points: np.ndarray | None = None

    def bound(self, query: np.ndarray) -> Distance:
        """Return a lower bound on the distance from ``query`` to any point in this node."""
        return -int(np.where(query > 0, self.high, self.low) @ query), self.least_id


def build_tree(ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> KDNode:
    """Recursively split the points at the median of their widest dimension until they fit a leaf."""
    points = _downcast_if_safe(points)
    low, high = points.min(axis=0), points.max(axis=0)
    bounds = low, high, int(max(high.max(), -low.min())), int(ids.min())
    if len(ids) <= leaf_rows:
        return KDNode(*bounds, ids=ids, points=points)
    order = np.argsort(points[:, np.argmax(high - low)], kind="stable")
    children = (
        build_tree(ids[half], points[half], leaf_rows)
        for half in np.array_split(order, 2)
    )
    return KDNode(*bounds, tuple(children))


def find_nearest_neighbours(
    tree: KDNode, query: np.ndarray, k: int, query_id: int, limit: Distance
) -> list[Distance]:
    """Return the ``k`` smallest distances below ``limit``, using best-first search."""
    narrow_query = _downcast_if_safe(query)
    wide_query = query.astype(object)
    l1_norm = np.abs(wide_query).sum()

    def overflow_safe_query(node: KDNode) -> np.ndarray:
        return narrow_query if node.reach * l1_norm < LONG_LIMIT else wide_query

    top_k: list[Distance] = []
    frontier = [(tree.bound(overflow_safe_query(tree)), tree)]
    while frontier and frontier[0][0] < limit:
        _, node = heapq.heappop(frontier)
        for child in node.halves:
            heapq.heappush(frontier, (child.bound(overflow_safe_query(child)), child))
        if not node.halves:
            costs = -(node.points @ overflow_safe_query(node))
            is_candidate = (costs <= limit[0]) & (node.ids != query_id)
            candidates = zip(
                costs[is_candidate].tolist(), node.ids[is_candidate].tolist()
            )
            top_k = sorted(
                [*top_k, *(distance for distance in candidates if distance < limit)]
            )[:k]
            limit = top_k[-1] if len(top_k) == k else limit
    return top_k


def _quantise(vectors: np.ndarray, scale: float) -> np.ndarray:
    """Return floor(scale * x) as int64 if all values fit with headroom, else as Python integers."""
    with np.errstate(over="ignore"):
        floors = np.floor(vectors * scale)
    too_large = np.abs(floors) >= LONG_LIMIT // 2
    quantised = np.where(too_large, 0, floors).astype(np.int64)
    if too_large.any():
        quantised = quantised.astype(object)
        quantised[too_large] = [
            math.floor(Fraction(x) * Fraction(scale)) for x in vectors[too_large]
        ]
    return quantised


def _downcast_if_safe(integers: np.ndarray) -> np.ndarray:
    can_downcast = integers.dtype == object and np.abs(integers).max() < LONG_LIMIT // 2
    return integers.astype(np.int64) if can_downcast else integers


def _score_as_long() -> Column:
    message = "the inner product of vectors %s and %s does not fit 64 bits; use a smaller scale"
    overflow_error = raise_error(format_string(message, "query_id", "vec_id"))
    return coalesce(col("score").try_cast("long"), overflow_error)
