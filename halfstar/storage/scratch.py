"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Writing an intermediate result as Parquet cuts its lineage, survives the loss of any executor,
and gives later joins its real size instead of an estimate.
"""

from __future__ import annotations

import posixpath
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from halfstar.storage import files

_scratch_folders: dict[str, str] = {}
_setup_lock = threading.RLock()
_created_tables: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("tables_made")

Arguments = ParamSpec("Arguments")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="halfstar-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir``, or a new path under the checkpoint directory. Neither is cleaned up."""
    return out_dir or f"{get_checkpoint_folder(spark)}/output-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    checkpoint_dir = get_checkpoint_folder(spark)
    with _setup_lock:
        if checkpoint_dir not in _scratch_folders:
            folder = f"{checkpoint_dir}/scratch-{uuid.uuid4().hex}"
            files.make_temp_folder(spark, folder)
            _scratch_folders[checkpoint_dir] = folder
    return f"{_scratch_folders[checkpoint_dir]}/{uuid.uuid4().hex}"


def materialize(
    frame: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back; ``options`` are passed to the writer."""
    spark = frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.options(**options or {}).parquet(path)
    _created_tables.get([]).append((spark, path))
    return spark.read.schema(frame.schema).parquet(path)


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    materialized = materialize(
        frame.observe(observation, *[c.alias(n) for n, c in metrics.items()])
    )
    return materialized, observation.get


@contextmanager
def temporarily_stored(spark: SparkSession, frame: DataFrame) -> Iterator[DataFrame]:
    """Write ``frame`` to a scratch table, yield it as read by ``spark``, then delete it."""
    path = new_scratch_path(spark)
    try:
        frame.write.parquet(path)
        yield spark.read.schema(frame.schema).parquet(path)
    finally:
        files.remove_temp_folder(spark, path)


def tidies_up(job: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """Decorate ``job`` to delete its scratch tables on exit, except those its result reads."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        job_tables, referenced_names = [], set()
        token = _created_tables.set(job_tables)
        try:
            result = job(*args, **kwargs)
            referenced_names = _get_table_names(result)
            return result
        finally:
            _created_tables.reset(token)
            for spark, path in job_tables:
                if posixpath.basename(path) in referenced_names:
                    _created_tables.get([]).append((spark, path))
                else:
                    files.remove_temp_folder(spark, path)

    return wrapper


def drop_scratch_tables(*frames: DataFrame) -> None:
    """Immediately delete the scratch tables backing ``frames``.

    Only tables created by the current :func:`tidies_up` job are deleted. Iterative jobs call this
    to clean up after the previous iteration.
    """
    names = set().union(*map(_get_table_names, frames))
    job_tables = _created_tables.get([])
    for spark, path in [
        table for table in job_tables if posixpath.basename(table[1]) in names
    ]:
        files.remove_temp_folder(spark, path)
        job_tables.remove((spark, path))


def _get_table_names(frame: DataFrame) -> set[str]:
    return {file.split("/")[-2] for file in frame.inputFiles()}
