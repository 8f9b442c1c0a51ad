"""Tests that data mixing meets each source's target word count."""

from __future__ import annotations

import itertools
from collections import Counter
from fractions import Fraction

import pytest

from halfstar.llm import jobs
from halfstar.llm.mixing import apply_mix, plan_mix
from halfstar.operators.frames import create_small_df
from tests.comparison import max_partition_size, collect_sorted_rows
from tests.llm.corpus import sort_rows, read_rows

DOCS = "doc_id long, source string, text string"
WEIGHTS = "source string, weight double"


def size(text):
    return len((text or "").encode().split())


def sum_by_key(pairs):
    totals = Counter()
    for key, value in pairs:
        totals[key] += value
    return totals


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, itertools.cycle([5, 2, 1])))
    capped_targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * sizes.total() - sum(capped_targets.values())
        shares = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        over_cap = [source for source in shares if shares[source] > 2 * sizes[source]]
        if not over_cap:
            return {**capped_targets, **shares}
        for source in over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def test_redistributes_excess_budget_and_meets_targets_exactly(setting):
    docs = read_rows(setting[1], "documents", "doc_id", "source", "text")
    sizes = sum_by_key((source, size(text)) for _, source, text in docs)
    targets = reference_targets(sizes)
    actual = jobs.source_mix(*setting).collect()
    assert sort_rows(
        (r.doc_id, r.source, r["size"], r.source_size) for r in actual
    ) == sort_rows(
        (doc_id, source, size(text), sizes[source]) for doc_id, source, text in docs
    )
    assert all(
        row.target == pytest.approx(float(targets[row.source])) for row in actual
    )
    assert all(0 <= row.taken <= 2 * row["size"] for row in actual)
    sampled_words = sum_by_key((row.source, row.taken) for row in actual)
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    truncated_counts = Counter(
        row.source for row in actual if row["size"] and row.taken % row["size"]
    )
    assert set(truncated_counts.values()) <= {1}


def test_mix_matches_planned_word_counts_regardless_of_partitioning(
    awkward_spark, odd_corpus
):
    docs = jobs.read_corpus_table(awkward_spark, odd_corpus, "documents")
    plan = jobs.mix_plan(docs)
    assert collect_sorted_rows(
        jobs.mix_plan(docs.repartition(5))
    ) == collect_sorted_rows(plan)
    mixed_df = apply_mix(docs, plan)
    rows = collect_sorted_rows(mixed_df, "doc_id", "text")
    assert mixed_df.columns == docs.columns
    assert sum_by_key((doc_id, size(text)) for doc_id, text in rows) == sum_by_key(
        collect_sorted_rows(plan, "doc_id", "taken")
    )
    originals = collect_sorted_rows(docs.dropna(subset="text"), "doc_id", "text")
    assert all(
        any(
            doc_id == orig_id and orig_text.startswith(text)
            for orig_id, orig_text in originals
        )
        for doc_id, text in rows
    )


def test_budget_can_run_out_within_duplicate_rows_after_multiple_epochs(spark):
    rows = [(1, "a", "one two\tthree\n")] * 3 + [(2, "unweighted", "x")]
    docs = create_small_df(spark, rows, DOCS)
    plan = plan_mix(
        docs, create_small_df(spark, [("a", 1.0), ("absent", 9.0)], WEIGHTS), 3.2, 5
    )
    assert collect_sorted_rows(plan, "doc_id", "taken") == [
        (1, 9),
        (1, 11),
        (1, 12),
        (2, 0),
    ]
    text_counts = Counter(
        text for (text,) in collect_sorted_rows(apply_mix(docs, plan), "text")
    )
    assert text_counts == {"one two\tthree\n": 10, "one two": 1}


def test_spreads_skewed_source_with_duplicates_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    docs = session.range(9000).selectExpr(
        "greatest(id, 6000) doc_id", "'hot' source", "'a b' text"
    )
    plan = plan_mix(docs, create_small_df(session, [("hot", 1.0)], WEIGHTS), 0.5, 1)
    assert (
        plan.groupBy().sum("taken").first()[0] == 9000
        and max_partition_size(plan) < 2500
    )
