"""End-to-end tests for the analysis, from input archives to the validation score."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from halfstar.plans.analysis import full_analysis_run
from halfstar.storage.tables import read_table
from tests.comparison import collect_sorted_rows


@pytest.fixture(scope="module")
def root(tmp_path_factory, small_dir):
    root_dir = tmp_path_factory.mktemp("analysis")
    (root_dir / "in").mkdir()
    for archive in pq.read_table(f"{small_dir}/rating_archives.parquet").to_pylist():
        (root_dir / "in" / f"{archive['archive_id']}.zip").write_bytes(
            archive["zip_bytes"]
        )
    return root_dir


def test_all_scores_are_null_without_a_readable_archive(spark, tmp_path):
    (tmp_path / "1.zip").write_bytes(b"")
    assert (
        collect_sorted_rows(
            full_analysis_run(spark, str(tmp_path)), "lam", "n_scored", "rmse"
        )
        == [(None, 0, None)] * 8
    )
