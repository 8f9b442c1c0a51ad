"""Skew-resistant joins between a fact table and lookup tables.

A lookup table within the broadcast threshold is broadcast. A larger one uses a shuffle join with
salting: the fact rows of each hot key are spread over several partitions, and that key's lookup
rows are replicated to all of them.
"""

from __future__ import annotations

import math
import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    grouping_id,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from halfstar.operators.frames import estimate_size_bytes, create_small_df
from halfstar.session import get_shuffle_partitions
from halfstar.storage.scratch import materialize

# Any key outside the MAX_HOT_KEYS most frequent holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
HOT_KEY_SAMPLE_FRACTION = 0.02
SALTS_PER_PARTITION = 4
LOW_CARDINALITY_BROADCAST_BYTES = 1 << 20
HASH_UNSAFE_TYPE_PATTERN = r"\b(map|variant|float|double)\b(?!:)"


@dataclass(frozen=True)
class LookupTable:
    """The right side of a join, with its join keys and options.

    ``how`` is left, inner, left_semi or left_anti. Keys in ``nullable`` use null-safe equality.
    ``few_keys`` marks low-cardinality keys, such as years, whose count does not grow with the data.
    Shuffling on those is a last resort, so the table is broadcast up to 1 MB regardless of the
    session's broadcast threshold.
    """

    table: DataFrame
    keys: Sequence[str]
    how: str = "left"
    nullable: Sequence[str] = ()
    few_keys: bool = False

    def is_small(self) -> bool:
        """Return whether the table is small enough to broadcast."""
        force_broadcast = (
            self.few_keys
            and estimate_size_bytes(self.table) <= LOW_CARDINALITY_BROADCAST_BYTES
        )
        return force_broadcast or can_broadcast(self.table)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The bytes of ``spark.sql.autoBroadcastJoinThreshold``."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def can_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within :func:`get_broadcast_threshold`."""
    return estimate_size_bytes(table) <= get_broadcast_threshold(table.sparkSession)


def materialize_if_large(table: DataFrame) -> DataFrame:
    """Materialize a filtered table estimated to be too large to broadcast, to get its real size."""
    return table if can_broadcast(table) else materialize(table)


class FactTable:
    """The left side of one or more joins to lookup tables.

    Hot keys are detected once, and only when a lookup table is too large to broadcast. Detection
    evaluates ``rows``, so it should be a table scan or similarly cheap. Otherwise, pass a cheaper
    DataFrame with the same keys as ``like``.
    """

    def __init__(self, rows: DataFrame, like: DataFrame | None = None):
        self.rows = rows
        self._measured = rows if like is None else like
        self._hot_keys: dict[tuple[str, ...], DataFrame | None] = {}

    def join(self, *lookup_tables: LookupTable) -> DataFrame:
        """Join to each lookup table in order. Every join key must be a column of ``rows``."""
        return reduce(self._join_side, lookup_tables, self.rows)

    def _join_side(self, left: DataFrame, right: LookupTable) -> DataFrame:
        if right.is_small():
            return _equi_join(
                left, broadcast(right.table), right.keys, right.nullable, right.how
            )
        hot_keys = self._hot(right.keys)
        if hot_keys is None:
            return _equi_join(left, right.table, right.keys, right.nullable, right.how)
        salted = _salt_rows(left, hot_keys, right.keys, _row_hash(self.rows))
        replicated = _replicate_for_salts(right.table, hot_keys, right.keys)
        salted_keys = [*right.keys, "_salt"]
        return _equi_join(
            salted, replicated, salted_keys, right.nullable, right.how
        ).drop("_salt")

    def _hot(self, keys: Sequence[str]) -> DataFrame | None:
        if tuple(keys) not in self._hot_keys:
            self._hot_keys[tuple(keys)] = find_hot_keys(self._measured, keys)
        return self._hot_keys[tuple(keys)]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nullable: Sequence[str] = (),
    few_keys: bool = False,
) -> DataFrame:
    """Join ``rows`` to a single lookup table. See :class:`LookupTable` for the options."""
    return FactTable(rows).join(LookupTable(table, keys, how, nullable, few_keys))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys that would skew a shuffle, each with its salt count ``_salts``, or None.

    Key frequencies are estimated from a sample. They affect only partitioning, never join results.
    """
    total_salts = get_shuffle_partitions(rows.sparkSession) * SALTS_PER_PARTITION
    sample = rows.select(*keys).sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    counts = sample.groupingSets([list(keys), []], *keys).agg(
        grouping_id().alias("_is_total"), count("*").alias("_n")
    )
    sorted_counts = counts.orderBy(desc("_is_total"), desc("_n"))
    top_counts = sorted_counts.limit(1 + min(total_salts, MAX_HOT_KEYS)).collect()
    hot_keys = []
    for row in top_counts[1:]:
        num_salts = math.ceil(row["_n"] / top_counts[0]["_n"] * total_salts)
        if num_salts > 1:
            hot_keys.append((*row[: len(keys)], num_salts))
    schema = sample.withColumn("_salts", lit(1)).schema
    return create_small_df(rows.sparkSession, hot_keys, schema) if hot_keys else None


def with_hot_key_salt(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a salt column ``_share`` that splits each hot key's rows and is null for other keys."""
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return rows.withColumn("_share", lit(None).cast("int"))
    salt = when(col("_salts") > 1, pmod(_row_hash(rows), "_salts"))
    return (
        _with_salt_count(rows, hot_keys, keys).withColumn("_share", salt).drop("_salts")
    )


def _with_salt_count(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return _equi_join(df, broadcast(hot_keys), keys, keys, "left").fillna({"_salts": 1})


def _row_hash(rows: DataFrame) -> Column:
    """Return a per-row hash that, unlike a random number, is stable across task retries.

    Including the partition ID spreads even duplicate rows. Maps and variants cannot be hashed, and
    floating-point sums may differ on a retry, so columns of those types are excluded.
    """
    stable_cols = [
        name
        for name, dtype in rows.dtypes
        if not re.search(HASH_UNSAFE_TYPE_PATTERN, dtype)
    ]
    return F.hash(spark_partition_id(), *stable_cols)


def _salt_rows(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str], row_hash: Column
) -> DataFrame:
    salt = pmod(row_hash, "_salts")
    return (
        _with_salt_count(rows, hot_keys, keys).withColumn("_salt", salt).drop("_salts")
    )


def _replicate_for_salts(
    table: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    salt = explode(sequence(lit(0), col("_salts") - 1))
    return (
        _with_salt_count(table, hot_keys, keys).withColumn("_salt", salt).drop("_salts")
    )


def _equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    nullable: Sequence[str],
    how: str,
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        (
            col(key).eqNullSafe(col(right_key))
            if key in nullable
            else col(key) == col(right_key)
        )
        for key, right_key in right_keys.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_keys), reduce(operator.and_, conditions), how
    )
    return joined.drop(*right_keys.values())
