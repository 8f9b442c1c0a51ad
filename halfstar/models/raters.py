"""User-movie pairs, packed once for repeated aggregation from movies to users and back.

A pack is a bounded batch of ratings, encoded in a few bytes each, that never splits a user. Packs
are grouped into partitions (the ``shelf`` column), one per task. A movie's value is sent once to
each partition that contains the movie, which returns one partial sum. Per-user values are never
shuffled. Users with too many ratings for a pack fall back to a row-level join.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, lit, pmod, xxhash64

from halfstar.functions.metrics import shrunk_mean
from halfstar.models.factors import MOVIE, USER
from halfstar.operators.frames import piece_count
from halfstar.operators.joins import FactTable
from halfstar.operators.packed import from_steps, pack, to_steps, unpack
from halfstar.storage.scratch import materialize

PACK_ROWS = 1_000_000
MIN_SHELF_ROWS = 250_000
MAX_SHELF_ROWS = 16_000_000


class UserRatings:
    """The user-movie pairs of ``ratings``, packed and partitioned by user.

    ``size`` is the row count of ``ratings``, and ``users`` has each user's rating count in ``n``.
    """

    def __init__(self, ratings: DataFrame, users: DataFrame, size: int):
        large_user_ids = [
            user
            for (user,) in users.filter(f"n > {PACK_ROWS}").select("user_id").collect()
        ]
        pairs = ratings.select("user_id", "movie_id")
        is_large = col("user_id").isin(large_user_ids)
        self._of_large_users = (
            FactTable(pairs.filter(is_large)) if large_user_ids else None
        )

        self._shelves = piece_count(
            ratings.sparkSession, size, MIN_SHELF_ROWS, MAX_SHELF_ROWS
        )
        num_packs = self._shelves * max(math.ceil(size / self._shelves / PACK_ROWS), 1)
        pack_id = pmod(xxhash64("user_id"), lit(num_packs)).cast("int")
        bucketed_df = pairs.filter(~is_large).withColumn("pack", pack_id)
        partition_id = (col("pack") % self._shelves).alias("shelf")
        self._packs = materialize(
            _packs(bucketed_df, num_packs).select(partition_id, "packed")
        )
        by_movie = (
            bucketed_df.select("movie_id", partition_id).distinct().groupBy("movie_id")
        )
        self._routes = materialize(by_movie.agg(collect_list("shelf").alias("shelves")))

    def absorbed(self, movies: DataFrame, value_col: str, lam: float) -> DataFrame:
        """For each ``movie_id``, sum the shrunk mean of ``value_col`` of each user who rated it."""

        def sum_user_means(packs: pa.Table, movie_values: pa.Table) -> pa.Table:
            movie_values = movie_values.sort_by("movie_id")
            movie_ids = movie_values["movie_id"].to_numpy()
            values = movie_values[value_col].to_numpy()
            sums = np.zeros(len(movie_ids))
            for arrays in map(unpack, packs["packed"]):
                positions = movie_ids.searchsorted(from_steps(arrays["movie_steps"]))
                user_idx = np.repeat(
                    np.arange(len(arrays["lengths"])), arrays["lengths"]
                )
                weights = arrays["lengths"].astype(float) + lam
                means = (
                    np.bincount(user_idx, values[positions][arrays["movie"]]) / weights
                )
                sums[positions] += np.bincount(arrays["movie"], means[user_idx])
            return pa.table({"movie_id": movie_ids, "absorbed": sums})

        def group_by_partition(df: DataFrame) -> GroupedData:
            return df.repartitionById(self._shelves, "shelf").groupBy("shelf")

        movies = movies.select("movie_id", value_col)
        routed = movies.join(self._routes, "movie_id")
        routed = routed.select(*movies.columns, explode("shelves").alias("shelf"))
        cogrouped = group_by_partition(self._packs).cogroup(group_by_partition(routed))
        partial_sums = cogrouped.applyInArrow(
            sum_user_means, "movie_id BIGINT, absorbed DOUBLE"
        )
        if large_user_pairs := self._of_large_users:
            by_user = large_user_pairs.join(MOVIE.side(movies)).groupBy("user_id")
            user_means = materialize(
                by_user.agg(shrunk_mean(value_col, lam).alias("absorbed"))
            )
            partial_sums = partial_sums.union(
                large_user_pairs.join(USER.side(user_means)).select(
                    *partial_sums.columns
                )
            )
        return partial_sums.groupBy("movie_id").agg(F.sum("absorbed").alias("absorbed"))


def _packs(bucketed_df: DataFrame, num_packs: int) -> DataFrame:
    def encode_pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("user_id")
        _, lengths = np.unique(table["user_id"].to_numpy(), return_counts=True)
        movie_ids, movie_idx = np.unique(
            table["movie_id"].to_numpy(), return_inverse=True
        )
        payload = pack(
            lengths=lengths, movie=movie_idx, movie_steps=to_steps(movie_ids)
        )
        return pa.table({"pack": table["pack"][:1], "packed": [payload]})

    by_pack = bucketed_df.repartitionById(num_packs, "pack").groupBy("pack")
    return by_pack.applyInArrow(encode_pack, "pack INT, packed BINARY")
