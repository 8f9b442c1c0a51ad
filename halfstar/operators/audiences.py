"""Exact distinct user counts per group, with task sizes that do not grow with the data.

The ratings are shuffled once into bounded partitions by user. Each task counts its own users for
every group, and the partial counts are summed. Only users with very many ratings are salted across
partitions; their IDs stay in the grouping key until they are deduplicated in the final aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from halfstar.operators.frames import piece_count
from halfstar.operators.joins import with_hot_key_salt
from halfstar.operators.totals import aggregate_totals

MIN_PIECE_ROWS, MAX_PIECE_ROWS = 50_000, 1_000_000


def aggregate_audience_totals(
    ratings: DataFrame, enrich: Callable[[DataFrame], DataFrame], *groups: Column
) -> DataFrame:
    """Return each group's keys, rating count ``n``, rating sum ``stars`` and distinct ``n_users``.

    ``enrich`` adds the columns that ``groups`` reference. ``groups`` are structs with the same
    schema, and each rating is counted once per struct. ``ratings`` is scanned several times, so it
    should be cheap to read.
    """
    num_partitions = piece_count(
        ratings.sparkSession, ratings.count(), MIN_PIECE_ROWS, MAX_PIECE_ROWS
    )
    partition_id = pmod(xxhash64("user_id", "_share"), lit(num_partitions)).cast("int")
    enriched_df = enrich(with_hot_key_salt(ratings, ["user_id"])).withColumn(
        "_piece", partition_id
    )
    salted_user_id = when(isnotnull("_share"), col("user_id")).alias("_shared_user")
    base_cols = ["_piece", "user_id", salted_user_id, "rating"]
    exploded_df = enriched_df.repartitionById(num_partitions, "_piece").select(
        *base_cols, inline(array(*groups))
    )
    keys = exploded_df.columns[len(base_cols) :]

    sums = [F.sum(name).alias(name) for name in ("n", "stars")]
    user_totals = aggregate_totals(
        exploded_df, "_piece", "user_id", "_shared_user", *keys
    )
    partial_counts = user_totals.groupBy("_shared_user", *keys).agg(
        *sums, count("*").alias("n_users")
    )
    distinct_users = when(isnull("_shared_user"), col("n_users")).otherwise(1)
    return partial_counts.groupBy(*keys).agg(
        *sums, F.sum(distinct_users).alias("n_users")
    )
