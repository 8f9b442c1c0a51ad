"""Aggregate expressions for model fitting and evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, sqrt, when

RANKING_DECIMALS = 9


def rmse(error: Column) -> Column:
    """Return the root mean squared error, or null for empty input or any missing prediction."""
    return when(count(error) == count("*"), sqrt(avg(error * error)))


def mae(error: Column) -> Column:
    """Return the mean absolute error, or null for empty input or any missing prediction."""
    return when(count(error) == count("*"), avg(F.abs(error)))


def shrunk_mean(value: Column | str, lam: float) -> Column:
    """Return the mean shrunk toward zero by adding a pseudo-count of ``lam`` to the group."""
    return F.sum(value) / (count("*") + lam)


def desc_rounded(score: Column | str) -> Column:
    """Sort descending, rounding so that scores differing only by floating-point error tie."""
    return F.round(score, RANKING_DECIMALS).desc()
