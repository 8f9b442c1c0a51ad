"""Additive rating aggregates (counts and sums) that can be rolled up repeatedly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit


def aggregate_totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the rating count ``n`` and rating sum ``stars`` per key."""
    return ratings.groupBy(*keys).agg(
        count("*").alias("n"), F.sum("rating").alias("stars")
    )


def roll_up_totals(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up totals to coarser grouping keys."""
    return totals.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("stars").alias("stars")
    )


def pooled_mean() -> Column:
    """Return an aggregate expression for the mean rating over a group of totals."""
    return F.sum("stars") / F.sum("n")


def deviation_sum(mu: float | None) -> Column:
    """Return the sum of the ratings' deviations from ``mu`` for one row of totals."""
    return col("stars") - col("n") * lit(mu).cast("double")
