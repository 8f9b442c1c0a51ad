"""Exact integer arithmetic on counts, avoiding off-by-one errors from floating-point rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, length, lit


def floor_div(count: Column, divisor: int) -> Column:
    """Divide a count by a positive divisor, rounding down."""
    return call_function("div", count, lit(divisor))


def ceil_div(count: Column, divisor: int) -> Column:
    """Divide a count by a positive divisor, rounding up."""
    return floor_div(count + (divisor - 1), divisor)


def power_of_ten(count: Column) -> Column:
    """Round a count down to a power of ten using its number of digits; return 0 for null."""
    return coalesce(F.pow(10, length(count.cast("string")) - 1).cast("long"), lit(0))
