"""Tests for the command-line interface of the corpus jobs."""

from __future__ import annotations

import os

import pytest

from halfstar import cli
from halfstar.llm.__main__ import JOBS, PARSER
from halfstar.storage.tables import read_table


@pytest.mark.parametrize("job", JOBS)
def test_every_corpus_job_prints_help(capsys, job):
    with pytest.raises(SystemExit) as exc_info:
        PARSER.parse_args([job.__name__, "--help"])
    assert (
        exc_info.value.code == 0 and job.__doc__.split()[0] in capsys.readouterr().out
    )


def test_tokenizer_dir_option_works_without_env_var(
    spark, small_dir, tmp_path, monkeypatch
):
    options = ["--tokenizer-dir", os.environ["TOKENIZER_DIR"], "--save", str(tmp_path)]
    monkeypatch.delenv("TOKENIZER_DIR")
    cli.run(spark, PARSER.parse_args(["pack_documents", small_dir, *options]))
    assert read_table(spark, str(tmp_path)).count() > 0
