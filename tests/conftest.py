"""Shared fixtures for Spark sessions and input data directories."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from halfstar.session import build_session
from tests import inputs
from tests.comparison import sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """A local Spark session with its own checkpoint directory."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # The test inputs are too small for the C2 JIT compiler to be worth its overhead.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("halfstar tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_spark(spark) -> SparkSession:
    """A UTC+14 session with ANSI mode, auto broadcast joins and whole-stage codegen disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.codegen.wholeStage", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return inputs.write_tables(
        tmp_path_factory.mktemp("odd"), **inputs.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return inputs.write_tables(tmp_path_factory.mktemp("empty"))
