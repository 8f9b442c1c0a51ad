"""Tests comparing unigram and context-tree scores with reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from halfstar.llm import jobs
from halfstar.llm.context_tree import bits_per_byte, fit_context_tree
from halfstar.llm.likelihood import fit_unigrams, score_texts
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    is_held_out,
    sort_rows,
    generate_text,
    read_rows,
    make_text_df,
)

HALF = Fraction(1, 2)


def get_bit_contexts(text, depth):
    """Yield ``(earlier bits of the byte, context, bit)`` for each bit of a text and its end marker."""
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from ((bits[:n], data[pos - depth : pos], bits[n]) for n in range(8))


def weighted(events):
    """Recursively compute the context-tree weighted probability of ``(context, bit)`` events."""
    kt_estimate = Fraction(1)
    bit_counts = Counter()
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= (bit_counts[bit] + HALF) / (bit_counts.total() + 1)
        bit_counts[bit] += 1
        children[context[-1:]].append((context[:-1], bit))
    if b"" in children:
        return kt_estimate
    return (kt_estimate + math.prod(map(weighted, children.values()))) / 2


@pytest.mark.parametrize(("depth", "broadcast_units"), [(0, 0), (2, 10), (4, 1000)])
def test_context_tree_scores_match_recursive_definition(spark, depth, broadcast_units):
    texts = [
        "abab abab",
        "Abracadabra é",
        "",
        "ab",
        "ab",
        "aba",
        None,
        "new: éé\U0001f3ac",
    ]
    train_events = defaultdict(list)
    for prefix, *event in (
        bit_context
        for text in texts[:5]
        for bit_context in get_bit_contexts(text, depth)
    ):
        train_events[prefix].append(event)
    expected = [
        sum(
            math.log10(
                weighted([*train_events[prefix], event])
                / weighted(train_events[prefix])
            )
            for prefix, *event in get_bit_contexts(text, depth)
        )
        for text in texts
    ]
    docs = make_text_df(spark, texts)
    model = fit_context_tree(docs, col("doc_id") < 5, depth)
    actual = collect_sorted_rows(
        score_texts(docs, {"tree": model}, broadcast_units), "doc_id", "tree.log10_p"
    )
    assert [score for _, score in actual] == pytest.approx(expected, rel=1e-9)


def test_unigram_baseline_matches_reference_counts(setting):
    docs = [
        (
            doc_id,
            is_held_out(doc_id, 5, 1),
            [*(text or "").encode().lower().split(), None],
        )
        for doc_id, text in read_rows(setting[1], "documents", "doc_id", "text")
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = sort_rows(
        (
            *(
                doc_id,
                held_out,
                len(tokens),
                sum(t in counts for t in tokens),
                counts.total(),
            ),
            math.fsum(
                math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
            ),
        )
        for doc_id, held_out, tokens in docs
    )
    actual = collect_sorted_rows(jobs.text_likelihoods(*setting))
    assert [row[:6] for row in actual] == [
        (*e[:5], pytest.approx(e[5], 1e-10)) for e in expected
    ]
    assert all(-math.inf < score < 0 < bits for *_, score, bits in actual)


def test_scores_are_independent_of_broadcast_limit(spark):
    rng = random.Random(1)
    docs = make_text_df(
        spark, [generate_text(rng, 50, "abc") for _ in range(20)] + ["y" * 99] * 2
    )
    models = {"words": fit_unigrams(docs, col("doc_id") % 2 == 0)}
    no_broadcast, full_broadcast = (
        collect_sorted_rows(score_texts(docs, models, n), "doc_id", "words.*")
        for n in (0, 10**6)
    )
    assert no_broadcast == [pytest.approx(row, 1e-12) for row in full_broadcast]


def test_unseen_in_domain_text_has_lowest_bits_per_byte(spark):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 80, "qxzvk"),
        *(generate_text(rng, 80) for _ in range(40)),
    ]
    docs = make_text_df(spark, texts)
    models = {
        "tree": fit_context_tree(docs, col("doc_id") > 1, depth=1),
        "blank": fit_context_tree(docs, lit(None).cast("boolean"), depth=0),
    }
    bits_per_byte_df = score_texts(docs, models).withColumns(
        {m: bits_per_byte(col(m)) for m in models}
    )
    (_, out_of_domain, untrained), (_, in_domain, _), *_ = collect_sorted_rows(
        bits_per_byte_df
    )
    assert in_domain < 4 < 8 < out_of_domain and untrained == pytest.approx(8)
