"""Extract UTC date fields from epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, year

SECONDS_PER_DAY = 86_400


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null if the input is null or out of range."""
    return date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).try_cast("int"))


def utc_year(epoch_seconds: Column) -> Column:
    """Extract the UTC calendar year from epoch seconds."""
    return year(utc_date(epoch_seconds))
