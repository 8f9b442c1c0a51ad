"""A long text gives the same results in pieces as whole, in bounded memory. Texts are made up."""

from __future__ import annotations

import base64
import multiprocessing
import random
import re
import zlib
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from halfstar.llm import (
    context_tree,
    language,
    likelihood,
    pii,
    quality,
    simhash,
    texts,
    tokens,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, make_text_df
from tests.llm.test_packing import (
    FRAGMENTS,
    plain_ids,
    tokenizer_and_encoder,
    get_tokenizer_path,
)

MEGABYTES = 20
BLOCK_BYTES = 20_000
MAX_ADDED_MEGABYTES = 200
PII_SAMPLES = [
    "Dr.\u00a0Éva Quill",
    "call 212–555–0147",
    "a@b.c",
    "1.2.3.4",
    "4111 1111 1111 1111",
]
REPEATED_FRAGMENTS = st.tuples(
    st.sampled_from([*FRAGMENTS, *PII_SAMPLES, "日本", "\U0001f3ac", "ing", "-", "ab"]),
    st.sampled_from([1, 1, 1, 2, 5, 40, 400]),
)
TEXTS = st.lists(
    REPEATED_FRAGMENTS.map(lambda pair: pair[0] * pair[1]), min_size=5
).map("".join)


def patch_chunk_size(size):
    return patch.object(texts, "PIECE_BYTES", size)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=150)
@given(TEXTS)
def test_stitched_windows_give_the_ids_of_the_whole_text(name, text):
    tokenizer, encoder = tokenizer_and_encoder(name)
    with patch.multiple(tokens, TOKENIZER_BYTES_AT_ONCE=4000, OVERLAP_BYTES=200):
        streamed = list(
            encoder.stream(np.frombuffer((f"{text}a" * 9).encode(), np.uint8))
        )
    expected = tokenizer.encode(f"{text}a" * 9, add_special_tokens=False).ids
    assert [number for ids in streamed for number in ids] == expected


@settings(deadline=None)
@given(TEXTS, st.integers(4, 300))
def test_features_and_spans_do_not_depend_on_the_pieces(tagger, text, size):
    def results():
        return quality.extract_text_features(pa.array([text])).tolist(), tagger.find(
            pa.array([text])
        )

    with patch_chunk_size(max(size, len(text) // 50)):
        in_pieces = results()
    assert in_pieces == results()


def test_spark_gives_the_same_rows_for_texts_in_pieces(spark, tagger):
    generator = random.Random(1)
    long = [
        generate_text(generator, 400) + " ".join(PII_SAMPLES * 9),
        "X" * 900 + " " * 900 + "x" * 900,
    ]
    docs = make_text_df(spark, [*long, *EDGE_CASE_TEXTS[:-2], *long])
    learn = col("doc_id") % 3 > 0

    def results():
        models = {
            "words": likelihood.fit_unigrams(docs, learn),
            "tree": context_tree.fit_context_tree(docs, learn, depth=1),
        }
        scores = collect_sorted_rows(
            likelihood.score_texts(docs, models, 50), "doc_id", "words.*", "tree.*"
        )
        marked = docs.select(
            "doc_id", simhash.fingerprint(), pii.redact_text(tagger).alias("t")
        )
        pieces = tokens.tokenize_into_pieces(docs, get_tokenizer_path(), 1, 16)
        return scores, sorted(marked.collect()), collect_sorted_rows(pieces)

    with patch_chunk_size(100), patch.multiple(
        tokens, TOKENIZER_BYTES_AT_ONCE=1500, IDS_AT_ONCE=40
    ):
        scores, *exact = results()
    whole_scores, *whole = results()
    assert exact == whole and scores == [
        pytest.approx(row, 1e-12) for row in whole_scores
    ]


def checksum_of_ids(text, _):
    checksum = 0
    for _, pieces in tokens._pieces(tokenizer_and_encoder()[1], text, 1, 4096):
        checksum = zlib.crc32(b"".join(pieces[0].as_py()), checksum)
    return checksum


def unit_totals(text, _):
    def totals(split):
        seen, repeated = 0, 0
        for units, offsets in split(text):
            nothing = pa.table(
                {"unit": units[:0], "n_learned": [], "log10_p": np.zeros(0)}
            )
            rare = (
                likelihood._compute_partial_scores(units, offsets, nothing)
                .field("rare")
                .flatten()
            )
            seen += rare.field("times").to_numpy().sum()
        for units, counts in likelihood._iter_unit_counts(text, split):
            repeated += counts @ (
                units.to_numpy() % 1009 if units.type == "int64" else counts > 0
            )
        return seen, repeated

    return totals(likelihood._split_words_with_eos), totals(
        lambda t: context_tree._iter_units_by_chunk(t, 4)
    )


def language_chances(text, _):
    numbers = np.random.default_rng(1)
    filters = [numbers.normal(size=(3, 256, 4))]
    weights = numbers.normal(size=(4, 2))
    language._sample_letter_positions(texts.to_bytes(text)[0], 100, numbers)
    return (
        language.ByteCNN(["a", "b"], filters, weights, np.zeros(2))
        .chances(text)
        .tolist()
    )


def features(text, _):
    return quality.extract_text_features(text).tolist()


def spans(text, tagger):
    return tagger.find(text)


def get_peak_memory_mb():
    return (
        int(re.search(r"VmHWM:\s*(\d+) kB", Path("/proc/self/status").read_text())[1])
        >> 10
    )


def measure(kernel, has_blanks, tagger):
    """In a new process: the megabytes that a kernel adds, and whether it is right in pieces."""
    generator = random.Random(2)
    words = f" {generate_text(generator, BLOCK_BYTES // 6)} {PII_SAMPLES[0]}."
    block = (
        words
        if has_blanks
        else base64.b64encode(generator.randbytes(15_000)).decode() + "7"
    )
    repeats = (MEGABYTES << 20) // len(block)
    data = np.tile(np.frombuffer(block.encode(), np.uint8), repeats)
    text = texts.from_bytes(data, np.array([0, len(data)]))
    kernel(pa.array([block]), tagger)
    before = get_peak_memory_mb()
    found = kernel(text, tagger)
    added = get_peak_memory_mb() - before
    if kernel is checksum_of_ids:
        # The tokenizer would need gigabytes for the whole, but it encodes each block alike.
        ids = np.append(
            np.tile(np.array(plain_ids(block)[:-1], "<u4"), repeats), np.uint32(1)
        )
        return added, found == zlib.crc32(ids)
    with patch_chunk_size(len(data)):
        return added, found == kernel(text, tagger)


@pytest.mark.skipif(
    not Path("/proc").is_dir(), reason="reads the peak memory from /proc"
)
def test_tens_of_megabytes_with_or_without_blanks_take_little_memory(tagger):
    kernels = (checksum_of_ids, unit_totals, spans, language_chances, features)
    cases = [
        (kernel, has_blanks, tagger)
        for kernel in kernels
        for has_blanks in (False, True)
    ]
    with multiprocessing.get_context("spawn").Pool(6, maxtasksperchild=1) as pool:
        added, agree = zip(*pool.starmap(measure, cases, chunksize=1))
    assert all(agree) and max(added) < MAX_ADDED_MEGABYTES, (agree, added)
