"""Tests for PII detection and redaction. All names, numbers and addresses are synthetic."""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import crf, jobs, pii
from halfstar.llm.pii_examples import generate_synthetic_examples
from halfstar.llm.pii_patterns import SPANS_SCHEMA, find_pattern_spans
from halfstar.llm.word_shapes import tokenise_with_shapes
from halfstar.operators.frames import create_small_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import sort_rows, read_rows, make_text_df

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a1.@_ -+()é\n",
    "b.c",
    "@d.e",
    "25",
    "0.0",
    "256.",
    "+44",
    "4111",
    "1111",
    "0000",
]
# Handwritten, independently of the training data generator. ⟦kind:text⟧ marks an expected span.
SENTENCES = [
    "We spoke with Dr.\u00a0⟦person:Ada Quill⟧ about the results.",
    'The badge read "Dr. ⟦person:Ada Quill⟧" in gold letters.',
    "She signed as “Mrs ⟦person:Éva Müller-Roth⟧” that year.",
    "Ask Prof.\u2009⟦person:Иван Петров⟧ or Mr. ⟦person:Sean O’Leary⟧ instead.",
    "Dear ⟦person:Tomas McAllister⟧, thank you for writing.",
    "Dear Customer, your parcel is on its way.",
    "Please call ⟦telephone:212–555–0147⟧ before noon.",
    "Our desk: ⟦telephone:(212)\u00a0555\u20110147⟧, weekdays only.",
    "電話は⟦telephone:２１２－５５５－０１４７⟧です。",
    "Tours start at ⟦address:1600 Pennsylvania Ave⟧ every hour.",
    "He moved to ⟦address:48 Old Mill Rd⟧. It was quiet there.",
    'Set token = "⟦secret:9f2c41d07be35a6688c0de14f7a9b3c2d5e60718⟧" and restart.',
    "export API_KEY=⟦secret:demo-Zq81LmT0pXw4Rb7Ny2Kc⟧ before you run it",
    "Send Authorization: Bearer ⟦secret:c2VjcmV0IGZvciB0ZXN0cyBvbmx5⟧ with each request.",
    "The default password: ⟦secret:tulip2024⟧ must be changed.",
    "Fixed in commit 9f2c41d07be35a6688c0de14f7a9b3c2d5e60718 last week.",
    "The key point is that a token of thanks costs 15–20 €, said The Times.",
]


def reference_pii_spans(text):
    def is_valid(kind, match):
        digits = [int(c) for c in reversed(match) if c.isdigit()]
        if kind == "card":
            checksum = sum(
                sum(divmod(d * (1 + n % 2), 10)) for n, d in enumerate(digits)
            )
            return 16 <= len(digits) <= 19 and checksum % 10 == 0
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_pii_spans(text)


def test_pattern_search_handles_very_long_tokens():
    text = (
        "a" * 10**6
        + " "
        + "1" * 10**5
        + ".1.1.1 "
        + "@" * 10**5
        + " "
        + "0" * 9000
        + ".1.2.3"
    )
    assert find_pattern_spans(text) == [("ip", len(text) - 9006, len(text))]


def test_reported_spans_include_reference_regex_spans(setting):
    expected = []
    spans_by_digest = {}
    secret_spans = set()
    for doc_id, text in read_rows(setting[1], "documents", "doc_id", "text"):
        spans = reference_pii_spans(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append(
            (doc_id, *(serialized.count(kind) for kind in PATTERNS), digest)
        )
        spans_by_digest[digest] = serialized
        matches = re.finditer('(?<=token = ")[0-9a-f]+', text or "")
        secret_spans |= {
            (doc_id, f"secret:{match.start()}:{match.end()}") for match in matches
        }
    actual = collect_sorted_rows(jobs.personal_data(*setting))
    assert [row[:6] for row in actual] == sort_rows(expected)
    assert all(
        spans.startswith(spans_by_digest[digest]) for *_, digest, spans in actual
    )
    tagger_spans = {
        (doc_id, span)
        for doc_id, *_, digest, spans in actual
        for span in filter(None, spans.removeprefix(spans_by_digest[digest]).split(","))
    }
    assert secret_spans <= tagger_spans and len(
        tagger_spans - secret_spans
    ) <= 0.01 * len(actual)


def test_tagger_precision_and_recall_on_held_out_examples(spark, tagger):
    examples = generate_synthetic_examples(spark, 500, seed=1).toArrow()
    span_lists = enumerate(examples["spans"].to_pylist())
    expected = {
        (row_index, tuple(span.values()))
        for row_index, spans in span_lists
        for span in spans
    }
    actual = set(tagger.tag(examples["text"].combine_chunks()))
    assert len(actual & expected) > 0.95 * max(len(actual), len(expected))


@pytest.mark.parametrize("sentence", SENTENCES)
def test_tags_handwritten_sentences(tagger, sentence):
    text = re.sub(r"⟦\w+:|⟧", "", sentence)
    actual = [
        (kind, text[start:end])
        for _, (kind, start, end) in tagger.tag(pa.array([text]))
    ]
    assert actual == re.findall(r"⟦(\w+):(.*?)⟧", sentence)


def test_windowed_decoding_matches_full_viterbi_pass(spark, tagger):
    text = " ".join(
        row.text for row in generate_synthetic_examples(spark, 300, seed=2).collect()
    )
    tokens = tokenise_with_shapes(pa.array([text]))
    emissions = tagger.field.emissions(np.pad(tokens.shapes, 1)[:, None])[:, 0]
    backpointers = []
    best_scores = emissions[0].astype(float)
    states = [0]
    for emission in emissions[1:]:
        candidate_scores = best_scores[:, None] + tagger.field.transitions
        best_scores = candidate_scores.max(axis=0) + emission
        backpointers.append(candidate_scores.argmax(axis=0))
    for previous_states in reversed(backpointers[1:]):
        states.append(previous_states[states[-1]])
    expected = [
        [position, state] for position, state in enumerate(states[:0:-1]) if state
    ]
    assert len(tokens.shapes) > 20 * pii.STRIDE_TOKENS
    assert tagger._inside_spans(tokens.shapes, tokens.offsets).T.tolist() == expected


def test_detects_spans_across_window_boundaries(tagger):
    texts = [
        "é " * num_words + "call 212-555-0147 today"
        for num_words in (*range(150, 170), 50_000)
    ]
    actual = [
        texts[row_index][start:end]
        for row_index, (_, start, end) in tagger.tag(pa.array(texts))
    ]
    assert actual == ["212-555-0147"] * len(texts)


def test_redacts_pii_and_preserves_other_text(spark, tagger):
    redactions = {
        "Ask Dr. Ada Quill, or write to ada@example.org.": "Ask Dr. [PERSON], or write to [EMAIL].",
        "née à 12 Larch Street, tel (212) 555-0147": "née à [ADDRESS], tel [TELEPHONE]",
        "pay with 4111 1111 1111 1111 or 378282246310005": "pay with [CARD] or [ACCOUNT]",
        "from 10.1.2.3@example.org as 000-12-3456": "from [EMAIL] as [IDENTITY]",
        "see +1 (212) 555-0147 192.168.100.200 now": "see [TELEPHONE] [IP] now",
    }
    clean_texts = [
        None,
        "",
        "On 2021-04-05 at 10:30, Version 2.0 cost $1,250.00 in New York.",
    ]
    clean_texts += ["order 4111111111111112 is no card"]
    docs_df = make_text_df(spark, [*redactions, *clean_texts])
    actual = collect_sorted_rows(
        docs_df.select("doc_id", pii.redact_text(tagger).alias("text"))
    )
    assert [text for _, text in actual] == [*redactions.values(), *clean_texts]


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("a", [None]), ("b", [(None, 0, 1)])]]
)
def test_falls_back_to_patterns_without_valid_training_examples(spark, rows):
    untrained_tagger = pii.train_tagger(
        create_small_df(spark, rows, f"text string, spans {SPANS_SCHEMA}"), steps=2
    )
    assert untrained_tagger.find(pa.array(["Dr. Ada Quill 1.2.3.4"])) == (
        [[("ip", 14, 21)]],
        [[]],
    )


def test_crf_decoding_and_gradients_match_brute_force():
    rng = np.random.default_rng(1)
    symbols = rng.integers(1, 4, size=(5, 4))
    states = rng.integers(3, size=(5, 4))
    slots = crf.fit_crf(list(symbols.T), list(states.T), 3, 0, 0).slots
    model = crf.ConditionalRandomField(
        slots, rng.normal(size=(len(slots) + 1, 3)), rng.random((3, 3))
    )
    paths = np.array(list(itertools.product(range(3), repeat=5)))

    def score_paths():
        emission_scores = model.emissions(symbols)[np.arange(5), :, paths].sum(axis=1)
        return emission_scores + model.transitions[paths[:, :-1], paths[:, 1:]].sum(
            axis=1, keepdims=True
        )

    def compute_loss():
        gold_scores = score_paths()[np.ravel_multi_index(states, [3] * 5), range(4)]
        return (np.logaddexp.reduce(score_paths()) - gold_scores).mean()

    assert (
        model.decode(symbols).T.tolist() == paths[score_paths().argmax(axis=0)].tolist()
    )
    parameters = (model.weights, model.transitions)
    for parameter, gradient in zip(parameters, model.gradients(symbols, states)):
        loss_before = compute_loss()
        step = 1e-7 * rng.normal(size=parameter.shape)
        parameter += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
