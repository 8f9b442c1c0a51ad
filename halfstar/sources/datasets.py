"""Read the Parquet tables in a data directory and validate them against their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT",
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "rating_feed": (
        "message_id BIGINT, received_at TIMESTAMP, "
        "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT"
    ),
    "rating_lines": "line_id BIGINT, file_name STRING, raw_line STRING",
    "movie_lines": "line_id BIGINT, raw_line STRING",
    "rating_archives": "archive_id BIGINT, zip_bytes BINARY",
}


class SchemaMismatchError(ValueError):
    """A declared column is missing from a table or has the wrong data type."""


def dataset_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's declared columns, failing fast on a schema mismatch."""
    df = spark.read.parquet(dataset_path(data_dir, name))
    expected_types = {
        f.name: f.dataType.simpleString() for f in StructType.fromDDL(SCHEMAS[name])
    }
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in expected_types.items()
        if actual_types.get(column) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
    return df.select(*expected_types)
