"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from halfstar.llm import pii
from halfstar.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import make_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(
    params=[
        ("spark", "small_dir"),
        ("awkward_spark", "odd_corpus"),
        ("spark", "empty_corpus"),
    ],
    ids=["sample", "odd", "empty"],
)
def setting(request) -> tuple[SparkSession, str]:
    """Return a session and data directory for each of the sample, edge-case and empty corpora."""
    return tuple(map(request.getfixturevalue, request.param))


@pytest.fixture(scope="session")
def tagger(spark) -> pii.Tagger:
    return pii.train_tagger(generate_synthetic_examples(spark))
