"""Tests for SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from halfstar.llm import bloom, jobs
from halfstar.llm.pigeonring import (
    BIT_VALUES,
    assign_bounded_buckets,
    chain_prefixes,
    find_spanning_edges,
)
from halfstar.llm.simhash import drop_near_duplicates
from halfstar.operators.frames import create_small_df
from tests.brute_force import find_component_roots
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import sort_rows, generate_text, read_rows


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def popcount(bits):
    return (bits % 2**64).bit_count()


def reference_component_roots(fingerprints, max_distance):
    pairs = itertools.combinations_with_replacement(fingerprints, 2)
    return find_component_roots(
        [(a, b) for a, b in pairs if popcount(a ^ b) <= max_distance]
    )


def test_near_duplicate_groups_match_all_pairs_reference(setting):
    rows = read_rows(setting[1], "documents", "doc_id", "text")
    docs = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = reference_component_roots({bits for _, bits in docs}, 2)
    min_id_by_root = {
        roots[bits]: doc_id
        for doc_id, bits in sort_rows(docs)[::-1]
        if doc_id is not None
    }
    expected = [
        (doc_id, f"{bits:016x}", min_id_by_root.get(roots[bits]))
        for doc_id, bits in docs
    ]
    assert collect_sorted_rows(jobs.near_duplicates(*setting)) == sort_rows(expected)


@given(
    st.sets(st.sampled_from(BIT_VALUES), min_size=1), st.integers(0, 5), st.randoms()
)
def test_pairs_within_max_distance_have_a_prefix_viable_chain(
    ring_bits, max_distance, rng
):
    flipped_bits = sum(rng.sample(sorted(ring_bits), min(max_distance, len(ring_bits))))
    chains = [
        chain_prefixes(sum(ring_bits), n, max_distance)
        for n in range(2 * max_distance + 1)
    ]
    assert any(
        all(popcount(flipped_bits & mask) <= threshold for mask, threshold in chain)
        for chain in chains
    )


@pytest.fixture(scope="module")
def crowded():
    """Return skewed fingerprints: a third share 48 bits, the rest are random walks of 1-4 bit flips per step."""
    rng = random.Random(3)
    fingerprints = {-(2**63) + rng.getrandbits(16) for _ in range(150)}
    for _ in range(15):
        fingerprint = rng.getrandbits(64) - 2**63
        for _ in range(20):
            fingerprint ^= sum(rng.sample(BIT_VALUES, rng.randint(1, 4)))
            fingerprints.add(fingerprint)
    return fingerprints


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(0, 5), (2, 999), (2, 40), (3, 999)]
)
def test_spanning_edges_yield_reference_components(
    spark, crowded, max_distance, bucket_size
):
    fingerprints_df = create_small_df(spark, zip(crowded), "fingerprint long")
    edges = collect_sorted_rows(
        find_spanning_edges(fingerprints_df, max_distance, bucket_size)
    )
    assert find_component_roots(
        [*edges, *zip(crowded, crowded)]
    ) == reference_component_roots(crowded, max_distance)


def test_splits_oversized_buckets(spark, crowded):
    buckets_df = assign_bounded_buckets(
        create_small_df(spark, zip(crowded), "fingerprint long"), 2, 40
    )
    assert buckets_df.groupBy("bucket").count().agg(F.max("count")).first()[0] <= 40


def test_deduplication_keeps_one_row_per_group_and_shuffles_candidates_once(
    awkward_spark,
):
    rng = random.Random(4)
    long_text = generate_text(rng, 3000)
    short_text = generate_text(rng, 50)
    unique_text = generate_text(rng, 50)
    expected = [
        (None, unique_text, "x"),
        (1, long_text + " more", "x"),
        (1, short_text, "x"),
        (7, None, "x"),
    ]
    duplicates = [
        *expected[2:],
        (2, long_text, "y"),
        (3, long_text.upper(), "y"),
        (None, short_text, "y"),
        (8, " ", "y"),
    ]
    docs_df = create_small_df(
        awkward_spark,
        duplicates + expected,
        "doc_id long, text string, identity string",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    # One exchange shuffles the candidate rows; the other shuffles the keys of the rows to keep.
    assert get_physical_plan(deduplicated_df).count(
        "Exchange hash"
    ) == 2 and collect_sorted_rows(deduplicated_df) == sort_rows(expected)


@pytest.mark.parametrize("max_words, most_shuffled", [(1 << 22, 400), (1, 20_000)])
def test_bloom_filter_limits_shuffled_rows_and_result_is_exact_when_saturated(
    spark, monkeypatch, max_words, most_shuffled
):
    shuffled_dfs, original_top_k = [], bloom.top_k
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    monkeypatch.setattr(
        bloom,
        "top_k",
        lambda *args: shuffled_dfs.append(args[0]) or original_top_k(*args),
    )
    df = spark.range(20_000).selectExpr("least(id, 19981) AS key", "'payload' AS word")
    decisions_df = df.groupBy("key").agg(
        count("*").alias("copies"), expr("key % 10 > 0 is_kept")
    )
    actual = collect_sorted_rows(
        bloom.filter_and_deduplicate(df, col("key"), decisions_df)
    )
    assert actual == [(key, "payload") for key in range(19_982) if key % 10]
    assert shuffled_dfs[0].count() <= most_shuffled
