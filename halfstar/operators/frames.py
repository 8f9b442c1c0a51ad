"""Small helpers for building, sizing and combining DataFrames."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.session import get_shuffle_partitions

RUN_LENGTH = 100_000


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, via Arrow to keep Python workers out of the plan."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size Spark uses to plan joins: the file size for a scan, else a high estimate."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the scan is too small for Spark to split it that finely."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    min_split_bytes = spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    return (
        df.repartition(cores)
        if estimate_size_bytes(df) < cores * min_split_bytes / 2
        else df
    )


def piece_count(spark: SparkSession, rows: int, smallest: int, largest: int) -> int:
    """Choose a partition count that loads cores evenly, with partition sizes between the bounds."""
    cores = spark.sparkContext.defaultParallelism
    task_waves = math.ceil(rows / (cores * largest))
    return max(min(task_waves * cores, rows // smallest), 1)


def repeat_rows(df: DataFrame, times: Column, index_col: str) -> DataFrame:
    """Repeat each row ``times`` times, numbering the copies from 1 in ``index_col``.

    Large repeat counts are split into chunks that are shuffled before they are exploded, so no
    single task has to produce all copies of a row.
    """
    chunk_starts = sequence(lit(1).cast("long"), times, lit(RUN_LENGTH))
    chunks_df = df.where(times > 0).withColumn("_run", explode(chunk_starts))
    chunk_indices = sequence("_run", least(col("_run") + (RUN_LENGTH - 1), times))
    shuffled_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks_df.columns
    )
    return shuffled_df.withColumn(index_col, explode(chunk_indices)).drop("_run")
