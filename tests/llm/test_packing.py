"""Tests comparing token IDs with the tokenizer's output and packing with best-fit decreasing."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm import jobs, tokens
from halfstar.llm.packing import BestFitPacker, assemble_sequences, pack_best_fit
from halfstar.operators.frames import create_small_df
from tests.comparison import max_partition_size, collect_sorted_rows
from tests.llm.corpus import sort_rows, generate_text, read_rows, make_text_df

CHARACTERS = "aZJ.,' \n\t7é\u0301\u030c\u00a0\x1c\x0b"
FRAGMENTS = [*CHARACTERS, "'s", "The", "<|endoftext|>", "<|ENDOFTEXT|>"]


def get_tokenizer_path(name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer_and_encoder(name=jobs.TOKENIZER_FILE):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), tokens.CachingEncoder(tokenizer_json)


def plain_ids(text):
    return [
        *tokenizer_and_encoder()[0].encode(text or "", add_special_tokens=False).ids,
        1,
    ]


def reference_remaining_capacity(lengths, capacity):
    """Return each sequence's remaining capacity after linear-scan best-fit decreasing."""
    remaining = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((free for free in remaining if free >= length), default=capacity)
        if best_fit < capacity:
            remaining.remove(best_fit)
        remaining.append(best_fit - length)
    return sorted(remaining)


def get_remaining_capacity(placements, capacity):
    """Return each sequence's remaining capacity from ``sequence, offset, length`` rows.

    Asserts that the pieces in each sequence are contiguous.
    """
    used_by_sequence = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == used_by_sequence[sequence]
        used_by_sequence[sequence] += length
    return sorted(capacity - used for used in used_by_sequence.values())


def test_document_splitting_and_packing_match_reference(setting):
    expected = []
    for doc_id, text in read_rows(setting[1], "documents", "doc_id", "text"):
        ids = np.array(plain_ids(text), "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            piece_ids = ids[start : start + 4096]
            expected.append(
                (doc_id, piece, start, len(piece_ids), zlib.crc32(piece_ids))
            )
    actual = collect_sorted_rows(jobs.pack_documents(*setting))
    assert [row[:5] for row in actual] == sort_rows(expected)
    placements = [
        (sequence, offset, length) for *_, length, _, sequence, offset in actual
    ]
    assert get_remaining_capacity(placements, 4096) == reference_remaining_capacity(
        [row[3] for row in expected], 4096
    )


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_word_cache_does_not_change_token_ids(name, texts):
    tokenizer, encoder = tokenizer_and_encoder(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.words_stand_alone == (name == jobs.TOKENIZER_FILE)
    assert encoder.encode(pa.array(["Cut off.", *texts])[1:]).to_pylist() == expected


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 2000)
    encoder = tokenizer_and_encoder()[1]
    rng = random.Random(1)
    for text in (generate_text(rng, 40) for _ in range(30)):
        assert encoder.encode(pa.array([text])).to_pylist() == [plain_ids(text)[:-1]]
    assert len(encoder.words) < 200


@given(st.integers(1, 40), st.lists(st.integers(0, 1000)))
def test_segment_tree_finds_best_fit_sequence(capacity, raw_lengths):
    lengths = sorted((n % capacity + 1 for n in raw_lengths), reverse=True)
    packer = BestFitPacker(capacity)
    placements = [(*packer.place(length), length) for length in lengths]
    assert get_remaining_capacity(placements, capacity) == reference_remaining_capacity(
        lengths, capacity
    )


def test_assembled_sequences_preserve_every_piece(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randint(0, 60)) for _ in range(50)]
    pieces = tokens.tokenize_into_pieces(
        make_text_df(spark, texts), get_tokenizer_path(), 1, 64
    )
    actual = []
    for sequence in assemble_sequences(
        pack_best_fit(pieces, 64, shard_pieces=30)
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) <= 64
        actual += zip(sequence.doc_ids, map(list, np.split(ids, sequence.offsets[1:])))
    tokenized_docs = list(enumerate(map(plain_ids, texts)))
    expected = [
        (doc_id, ids[start : start + 64])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    ]
    assert sorted(actual) == sorted(expected)


def test_spreads_duplicate_pieces_across_shards_with_little_padding(spark):
    pieces = spark.range(6000).selectExpr(
        "if(id % 3 = 0, 0, id) doc_id",
        "0 piece",
        "pmod(hash(doc_id), 50) + 1 length",
        "'x' shard",
    )
    packed_df = pack_best_fit(pieces, 100, shard_pieces=1000)
    remaining = get_remaining_capacity(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), 100
    )
    assert min(remaining) >= 0 and sum(remaining) < len(remaining)
    assert max_partition_size(packed_df) < 1200 and set(
        collect_sorted_rows(packed_df, "shard")
    ) == {("x",)}


def test_sharded_packing_is_independent_of_partitioning(spark):
    pieces = spark.range(6000).selectExpr(
        "if(id % 3 = 0, NULL, id div 4) doc_id",
        "0 piece",
        "pmod(hash(doc_id), 99) + 1 length",
    )
    rows_3_partitions, rows_5_partitions = (
        collect_sorted_rows(pack_best_fit(pieces.repartition(n), 100, 1000))
        for n in (3, 5)
    )
    assert rows_3_partitions == rows_5_partitions and len(rows_3_partitions) == 6000


def test_pieces_with_invalid_length_get_null_offset(spark):
    rows = [(1, 0, length, "old") for length in (None, 0, 8, 9)]
    pieces = create_small_df(
        spark, rows, "doc_id long, piece int, length long, offset string"
    )
    actual = collect_sorted_rows(pack_best_fit(pieces, 8), "length", "offset")
    assert actual == [(None, None), (0, None), (8, 0), (9, None)]
