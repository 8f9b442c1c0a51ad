"""Tests for versioned tables, scratch storage and schema validation."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from halfstar.sources.datasets import SchemaMismatchError, read_dataset
from halfstar.storage.files import glob_paths
from halfstar.storage.scratch import (
    materialize,
    materialize_with_metrics,
    drop_scratch_tables,
    get_checkpoint_folder,
    tidies_up,
)
from halfstar.storage.tables import read_or_build, read_table, table_exists, write_table
from tests.comparison import collect_sorted_rows


def test_write_can_overwrite_its_source_table(spark, tmp_path):
    original_df = write_table(spark.range(3), str(tmp_path))
    write_table(original_df.select(col("id") + 10), str(tmp_path))
    assert collect_sorted_rows(read_table(spark, str(tmp_path))) == [
        (10,),
        (11,),
        (12,),
    ]
    assert original_df.count() == 3


def test_failed_write_preserves_previous_version(spark, tmp_path):
    write_table(spark.range(2), str(tmp_path))
    with pytest.raises(PySparkException):
        write_table(
            spark.range(100).selectExpr("if(id = 99, raise_error('lost'), id) AS id"),
            str(tmp_path),
        )
    assert read_table(spark, str(tmp_path)).count() == 2
    assert write_table(spark.range(5), str(tmp_path)).count() == 5


def test_write_preserves_unrelated_files_in_table_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    write_table(spark.range(1), str(tmp_path))
    write_table(spark.range(2), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_incomplete_version_is_treated_as_missing_table(spark, tmp_path):
    (tmp_path / "v00000001").mkdir()
    assert not table_exists(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path))


def test_read_or_build_does_not_rebuild_existing_table(spark, tmp_path):
    read_or_build(spark, str(tmp_path), lambda: spark.range(4))
    assert read_or_build(spark, str(tmp_path), pytest.fail).count() == 4


def test_materialize_writes_to_checkpoint_directory(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize(
    ("size", "expected"), [(4, {"n": 4, "total": 6}), (0, {"n": 0, "total": None})]
)
def test_materialize_with_metrics_returns_aggregates(spark, size, expected):
    assert (
        materialize_with_metrics(spark.range(size), n=count("*"), total=F.sum("id"))[1]
        == expected
    )


def test_job_cleans_up_only_its_own_scratch_tables_even_on_failure(spark):
    input_df = materialize(spark.range(1))
    scratch_dfs = []

    def exists(df):
        return bool(glob_paths(spark, df.inputFiles()[0]))

    @tidies_up
    def failing_job():
        scratch_dfs.extend([materialize(input_df), materialize(input_df)])
        drop_scratch_tables(input_df, scratch_dfs[0])
        assert [*map(exists, [input_df, *scratch_dfs])] == [True, False, True]
        raise InterruptedError

    with pytest.raises(InterruptedError):
        failing_job()
    assert [*map(exists, [input_df, *scratch_dfs])] == [True, False, False]


def test_checkpoint_directory_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_read_dataset_raises_on_schema_mismatch(spark, tmp_path):
    spark.sql("SELECT 'one' AS movie_id, 'A' AS title").write.parquet(
        f"{tmp_path}/movies.parquet"
    )
    with pytest.raises(
        SchemaMismatchError, match="movie_id should be bigint but is string.*genres"
    ):
        read_dataset(spark, str(tmp_path), "movies")
