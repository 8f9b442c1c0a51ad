"""Tests for each stage of the corpus pipeline. The injected texts and PII are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from halfstar.llm.jobs import read_corpus_table
from halfstar.storage.scratch import materialize
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_tables,
    generate_text,
    write_corpus,
)

ORIGINAL, COPY, NEAR_COPY, JUNK, PRIVATE = range(1000, 1005)
CLEAN_DOC_IDS = {doc_id for doc_id in range(5, 80) if doc_id % 5}


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    tables = make_edge_case_tables()
    rng = random.Random(9)
    long_text = generate_text(rng, 3000)
    short_text = generate_text(rng, 200)
    texts = [
        long_text,
        long_text,
        long_text + " end",
        short_text.replace(" ", "$$ "),
        f"{short_text} ada@example.org",
    ]
    tables["documents"] += [
        (ORIGINAL + n, t, "aa", "big", len(t)) for n, t in enumerate(texts)
    ]
    return write_corpus(tmp_path_factory.mktemp("planted"), **tables)


@pytest.fixture(scope="module")
def outputs(spark, planted_dir):
    """Return the collected input rows, followed by the output rows of each stage."""
    dfs = [read_corpus_table(spark, planted_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(materialize(stage(spark, dfs[-1], planted_dir)))
    assert all(df.dtypes == dfs[0].dtypes for df in dfs[:-1])
    return [df.collect() for df in dfs]


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_quality_filter_drops_junk_and_keeps_clean_documents(outputs):
    retained_ids = set(ids(outputs[1]))
    assert retained_ids >= {*CLEAN_DOC_IDS, ORIGINAL, COPY, NEAR_COPY, PRIVATE}
    assert retained_ids.isdisjoint([JUNK, *range(0, 80, 5)])


def test_deduplication_keeps_one_document_per_group(outputs):
    id_counts = ids(outputs[2])
    assert [id_counts[n] for n in (ORIGINAL, COPY, NEAR_COPY, 1, 2, -(2**62))] == [
        1,
        0,
        0,
        1,
        0,
        1,
    ]
    assert set(id_counts) >= CLEAN_DOC_IDS


def test_redaction_changes_only_pii(outputs):
    before, after = ({row.doc_id: row.text for row in rows} for rows in outputs[2:4])
    assert ids(outputs[3]) == ids(outputs[2]) and all(
        after[n] == before[n] for n in CLEAN_DOC_IDS
    )
    assert after[PRIVATE] == before[PRIVATE].replace("ada@example.org", "[EMAIL]")


def test_mixing_increases_word_count_by_50_percent(outputs):
    before, after = (
        sum(len((row.text or "").encode().split()) for row in rows)
        for rows in outputs[3:5]
    )
    assert after == pytest.approx(1.5 * before, abs=5)
    assert all(row.n_chars == len(row.text) for row in outputs[4])
    assert all(row[name] == name for row in outputs[4] for name in CONFLICTING_COLUMNS)


def test_packing_covers_all_mixed_rows_and_matches_end_to_end_run(
    spark, planted_dir, outputs
):
    assert ids(row for row in outputs[5] if row.piece == 0) == ids(outputs[4])
    end_to_end_rows = collect_sorted_rows(corpus_pipeline.run(spark, planted_dir))
    assert Counter(row[:5] for row in end_to_end_rows) == Counter(
        row[:5] for row in outputs[5]
    )


def test_stages_accept_unfiltered_edge_case_rows(awkward_spark, odd_corpus):
    docs_df = read_corpus_table(awkward_spark, odd_corpus, "documents")
    for _, stage in corpus_pipeline.STAGES[1:3]:
        result_df = stage(awkward_spark, docs_df, odd_corpus)
        assert result_df.columns == docs_df.columns and None in [
            row.text for row in result_df.collect()
        ]


@pytest.mark.parametrize("extra", ["1 AS other", "'many' AS n_chars"])
def test_stages_preserve_schema_and_unrelated_columns(
    spark, odd_corpus, tagger, monkeypatch, extra
):
    monkeypatch.setattr(corpus_pipeline.pii, "train_tagger", lambda _: tagger)
    docs_df = spark.range(1).selectExpr(
        "id AS doc_id", "'a@b.c d' AS text", "'s' AS source", extra
    )
    for _, stage in corpus_pipeline.STAGES[2:4]:
        result_df = stage(spark, docs_df, odd_corpus)
        assert (
            result_df.dtypes == docs_df.dtypes
            and result_df.first()[-1] == docs_df.first()[-1]
        )


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
