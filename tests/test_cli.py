"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from halfstar import cli
from halfstar.models.effects import load_model
from halfstar.plans.splits import Settings
from halfstar.storage.tables import read_table


@pytest.mark.parametrize(
    "command", [[], *[[job.__name__] for job in cli.JOBS]], ids=" ".join
)
def test_help_prints_usage_for_every_command(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        cli.build_parser().parse_args([*command, "--help"])
    assert exc_info.value.code == 0 and "usage: halfstar" in capsys.readouterr().out


def test_passes_options_to_job(spark, odd_dir, tmp_path):
    argv = ["regularized_effects", odd_dir, "--out-dir", str(tmp_path), "--lam", "2.5"]
    cli.run(spark, cli.build_parser().parse_args(argv))
    assert load_model(spark, f"{tmp_path}/model").lam == 2.5


def test_streaming_job_accepts_options_and_saves_result(spark, odd_dir, tmp_path):
    argv = [
        "stream_late_ratings",
        odd_dir,
        "--files-per-batch",
        "1",
        "--save",
        str(tmp_path),
    ]
    cli.run(spark, cli.build_parser().parse_args(argv))
    assert read_table(spark, str(tmp_path)).count() > 0


def test_rejects_unsupported_job_option():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["dataset_summary", "data", "--seed", "2"])
