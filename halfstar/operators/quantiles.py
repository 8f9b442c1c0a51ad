"""Exact quantiles in bounded memory."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, least, lit, when

NUM_BUCKETS = 4096


@dataclass(frozen=True)
class Distribution:
    """A column's finite values, summarised in at most ``NUM_BUCKETS + 1`` equal-width buckets.

    A bucket with a single distinct value needs no further scan, so discrete values such as star
    ratings take one pass. Any other bucket is subdivided recursively when a quantile falls into it.
    """

    values: DataFrame
    slices: Sequence[Row]

    @classmethod
    def of(
        cls, df: DataFrame, column: str, bounds: tuple[float, float] | None = None
    ) -> Distribution:
        """Summarise a column. ``bounds`` is an optional hint of its range that saves a scan."""
        values = df.select(col(column).cast("double").alias("x")).filter(
            F.abs("x") < math.inf
        )
        bucket_stats = values.groupBy(
            _bucket_index(col("x"), bounds).alias("slice")
        ).agg(count("*").alias("n"), F.min("x").alias("low"), F.max("x").alias("high"))
        return cls(values, sorted(bucket_stats.collect()))

    @property
    def size(self) -> int:
        """The number of values."""
        return sum(bucket.n for bucket in self.slices)

    def quantiles(self, probabilities: Sequence[float]) -> list[float]:
        """Return quantiles, linearly interpolated at zero-based position ``q * (size - 1)``."""
        if not self.slices:
            return []
        positions = [q * (self.size - 1) for q in probabilities]
        value_at = self._sorted_values(
            {f(pos) for pos in positions for f in (math.floor, math.ceil)}
        )
        pairs = [
            (value_at[math.floor(pos)], value_at[math.ceil(pos)]) for pos in positions
        ]
        return [
            low + (high - low) * (pos % 1) for pos, (low, high) in zip(positions, pairs)
        ]

    def _sorted_values(self, positions: set[int]) -> dict[int, float]:
        value_at, offset = {}, 0
        for bucket in self.slices:
            local_positions = {
                pos - offset for pos in positions if offset <= pos < offset + bucket.n
            }
            if local_positions and bucket.low < bucket.high:
                bucket_df = self.values.filter(
                    col("x").between(bucket.low, bucket.high)
                )
                local_values = Distribution.of(
                    bucket_df, "x", (bucket.low, bucket.high)
                )._sorted_values(local_positions)
            else:
                local_values = dict.fromkeys(local_positions, bucket.low)
            value_at.update(
                {offset + pos: value for pos, value in local_values.items()}
            )
            offset += bucket.n
        return value_at


def _bucket_index(x: Column, bounds: tuple[float, float] | None) -> Column:
    if bounds is None:
        return lit(0).cast("long")
    low, high = bounds
    normalized = least(greatest((x - low) / (high - low), lit(0.0)), lit(1.0))
    return floor(normalized * NUM_BUCKETS)


def with_median(
    counts: DataFrame,
    groups: Sequence[str],
    value_col: str,
    count_col: str,
    output_col: str,
) -> DataFrame:
    """Add each group's exact median to a frequency table with one row per group and value.

    The window covers distinct values rather than raw rows, so it stays small even for a very
    large group.
    """
    window = Window.partitionBy(*groups)
    running_count = F.sum(count_col).over(
        window.orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    )
    with_totals = counts.withColumns(
        {"_through": running_count, "_size": F.sum(count_col).over(window)}
    )
    lower = F.min(when(2 * col("_through") >= col("_size"), col(value_col))).over(
        window
    )
    upper = F.min(when(2 * col("_through") > col("_size"), col(value_col))).over(window)
    return with_totals.withColumn(output_col, (lower + upper) / 2).drop(
        "_through", "_size"
    )
