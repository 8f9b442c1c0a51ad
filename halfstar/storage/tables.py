"""Versioned output tables with atomic overwrites.

A table is a directory of numbered Parquet versions: ``v00000001``, ``v00000002`` and so on. The
current version is the highest one with Spark's ``_SUCCESS`` marker. Each write adds a version, so
an interrupted write leaves the previous one readable and a job can read the table it is
overwriting. Old versions are never deleted here; expire them with a storage retention policy.
Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.session import map_concurrently
from halfstar.storage import files

VERSION_GLOB = "v" + "[0-9]" * 8


def list_complete_versions(spark: SparkSession, pattern: str) -> list[str]:
    """List the committed versions of tables matching ``pattern``, sorted by table and version."""
    markers = files.glob_paths(spark, f"{pattern}/{VERSION_GLOB}/_SUCCESS")
    return [posixpath.dirname(marker) for marker in markers]


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether the table has at least one committed version."""
    return bool(list_complete_versions(spark, path))


def get_current_version(spark: SparkSession, path: str) -> str:
    """Return the Parquet directory of the table's latest committed version."""
    versions = list_complete_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete table at {path}")
    return versions[-1]


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table's current version as a snapshot that later writes don't affect."""
    return spark.read.parquet(get_current_version(spark, path))


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``frame`` as the table's new version and read it back."""
    spark = frame.sparkSession
    all_versions = files.glob_paths(spark, f"{path}/{VERSION_GLOB}")
    next_version = int(all_versions[-1][-8:]) + 1 if all_versions else 1
    version_path = f"{path}/v{next_version:08d}"
    writer = frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(version_path, partitionBy=list(partition_by) or None)
    return spark.read.schema(frame.schema).parquet(version_path).select(*frame.columns)


def write_tables(folder: str, frames: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write independent tables concurrently, each under its name in ``folder``."""
    spark = next(iter(frames.values())).sparkSession

    def write(name: str) -> DataFrame:
        return write_table(frames[name], f"{folder}/{name}")

    return map_concurrently(spark, write, frames)


def read_or_build(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table, building and writing it first if it has no committed version."""
    return (
        read_table(spark, path)
        if table_exists(spark, path)
        else write_table(build(), path)
    )
