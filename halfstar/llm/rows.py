"""Pass a caller's columns through an operator in a single struct, to avoid name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def pack_row() -> Column:
    """Pack all columns into a struct named ``row``."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Expand ``row`` into columns and add ``new_columns``, replacing any with the same name."""
    row = col("row")
    for name, column in new_columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")
