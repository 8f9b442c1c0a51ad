"""The global tree of an LSH forest, which partitions rows into shards and routes queries to them.

Routing follows Lv et al., "Multi-Probe LSH" (2007). The closer a query is to a hyperplane, the more
likely a neighbour lies on the other side. This gives each hash range a probability of containing a
neighbour, and a query probes the most likely shards until the remaining probability is small.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, explode, expr, lit

from halfstar.operators.ordering import add_running_total
from halfstar.storage.scratch import materialize, drop_scratch_tables

HASH_BITS = 64
# Spark has no unsigned integers, so a hash is stored as its unsigned value minus this offset.
SIGN_BIT = 1 << (HASH_BITS - 1)
SAME_DIRECTION_COSINE = 1 - 1e-14


@dataclass(frozen=True)
class RoutingTree:
    """Holds ``rows`` with their hash (``string``) and ``shard``, and shard bounds in ``starts``."""

    rows: DataFrame
    starts: Broadcast
    shards: int
    seed: int

    @classmethod
    def of(cls, vectors: DataFrame, shard_rows: int, seed: int) -> RoutingTree:
        """Hash vectors with distinct ids and range-partition them into shards by hash and id."""
        hashed_df = materialize(vectors.withColumn("string", _lsh_hash(seed)))
        keys_df, _ = add_running_total(
            hashed_df.drop("embedding"), ["string", "vec_id"], lit(1), "place"
        )
        shard = expr(f"int((place - 1) div {shard_rows}) AS shard")
        keys_df = materialize(keys_df.select("vec_id", "string", shard))
        min_hashes = (
            keys_df.filter("shard > 0")
            .groupBy("shard")
            .min("string")
            .toArrow()
            .column(1)
        )
        starts = np.sort(np.append(min_hashes, np.int64(-SIGN_BIT)))
        sharded_df = materialize(hashed_df.join(keys_df.drop("string"), "vec_id"))
        drop_scratch_tables(hashed_df, keys_df)
        return cls(
            sharded_df,
            vectors.sparkSession.sparkContext.broadcast(starts),
            len(starts),
            seed,
        )

    def with_home(self, queries: DataFrame) -> DataFrame:
        """Add each query's hash (``string``) and home ``shard``, the first that may contain it."""
        starts = self.starts

        def find_home_shards(hashes: pa.Array) -> pa.Array:
            return pa.array(starts.value[1:].searchsorted(hashes), pa.int32())

        hashed_df = queries.withColumn("string", _lsh_hash(self.seed))
        return hashed_df.withColumn(
            "shard", arrow_udf(find_home_shards, "int")("string")
        )

    def visits(self, queries: DataFrame, miss_chance: float) -> DataFrame:
        """Route each query to its home ``shard`` and any likely to have a row within ``cosine``."""
        starts, seed = self.starts, self.seed

        def route_queries(
            vectors: pa.Array, home_shards: pa.Array, cosines: pa.Array
        ) -> pa.Array:
            rows = zip(
                _hyperplane_margins(vectors, seed),
                home_shards.to_pylist(),
                cosines.fill_null(0).to_pylist(),
            )
            shards = [
                list(
                    {
                        home_shard,
                        *select_candidate_shards(
                            starts.value, margins, cosine, miss_chance
                        ),
                    }
                )
                for margins, home_shard, cosine in rows
            ]
            return pa.array(shards, pa.list_(pa.int32()))

        shards = arrow_udf(route_queries, "array<int>")("embedding", "shard", "cosine")
        return queries.select("vec_id", "embedding", explode(shards).alias("shard"))


def select_candidate_shards(
    starts: np.ndarray, margins: np.ndarray, cosine: float, miss_chance: float
) -> list[int]:
    """Select shards so that a row at ``cosine`` is missed with probability at most ``miss_chance``.

    Shard ranges are bisected best-first, so the cost scales with the number of shards returned. A
    query that has already found rows in its exact direction cannot improve, so it gets no shards.
    """
    if not 0 < cosine < SAME_DIRECTION_COSINE:
        return list(range(len(starts))) if cosine <= 0 else []
    scale = cosine / math.sqrt(2 * (1 - cosine**2))
    bit_probs = [math.erfc(-margin * scale) / 2 for margin in margins.tolist()]

    def compute_range_prob(start: int, end: int) -> float:
        cumulative_prob = (
            sum(_hash_order_probabilities(bit_probs, int(starts[end])))
            if end < len(starts)
            else 1.0
        )
        return (
            cumulative_prob
            - _hash_order_probabilities(bit_probs, int(starts[start]))[0]
        )

    selected = []
    remaining_prob = 1.0
    frontier = [(-1.0, 0, len(starts))]
    while frontier and remaining_prob > miss_chance:
        neg_prob, start, end = heapq.heappop(frontier)
        remaining_prob += neg_prob
        if end - start == 1:
            selected.append(start)
            continue
        middle = (start + end) // 2
        for half in ((start, middle), (middle, end)):
            prob = compute_range_prob(*half)
            heapq.heappush(frontier, (-prob, *half))
            remaining_prob += prob
    return selected


def rescale_rows(points: np.ndarray) -> np.ndarray:
    """Scale each row to near 1 by a power of two, which avoids overflow and preserves cosines."""
    return np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])


def _hash_order_probabilities(
    bit_probs: list[float], hash_value: int
) -> tuple[float, float]:
    """Return P(hash < ``hash_value``) and P(hash == ``hash_value``), given each P(bit == 1)."""
    prob_below, prob_equal = 0.0, 1.0
    for prob_one, bit in zip(bit_probs, f"{hash_value + SIGN_BIT:0{HASH_BITS}b}"):
        if bit == "1":
            prob_below += prob_equal * (1 - prob_one)
        prob_equal *= prob_one if bit == "1" else 1 - prob_one
    return prob_below, prob_equal


def _lsh_hash(seed: int) -> Column:
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        hashes = np.packbits(_hyperplane_margins(vectors, seed) > 0).view(
            ">u8"
        ) ^ np.uint64(SIGN_BIT)
        return pa.array(hashes.astype(np.int64))

    return arrow_udf(hash_vectors, "long")("embedding")


def _hyperplane_margins(vectors: pa.Array, seed: int) -> np.ndarray:
    """Return each normalised vector's dot products with the hyperplane normals for its dimension."""
    dims = vectors.value_lengths().to_numpy()
    margins = np.empty((len(vectors), HASH_BITS))
    for dim in np.unique(dims):
        points = rescale_rows(
            vectors.filter(dims == dim).flatten().to_numpy().reshape(-1, dim)
        )
        normals = np.random.default_rng([seed, dim]).standard_normal((dim, HASH_BITS))
        margins[dims == dim] = (
            points @ normals / np.linalg.norm(points, axis=1, keepdims=True)
        )
    return margins
