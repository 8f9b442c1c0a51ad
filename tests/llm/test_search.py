"""Tests for approximate and exact vector search against a brute-force reference."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from halfstar.llm import jobs, jobs_sql, kd_search, prefix_forest
from halfstar.llm.kd_search import exact_top_k
from halfstar.llm.prefix_forest import PrefixForest, approximate_neighbours
from halfstar.llm.prefix_routing import select_candidate_shards
from halfstar.llm.vectors import search_shards
from halfstar.operators.frames import create_small_df
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import read_rows, write_corpus

SCHEMA = "vec_id long, embedding array<double>"


def cosine(a, b):
    return (a * b).sum() / np.sqrt((a * a).sum() * (b * b).sum())


def brute_force_top_k(vectors, query_stride, k, score_fn):
    """Return top-k ``query_id, rank, vec_id, score`` rows by exhaustive comparison."""
    results = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % query_stride == 0):
        candidate_ids = [
            n
            for n in vectors
            if n != query_id and len(vectors[n]) == len(vectors[query_id])
        ]
        top_k = sorted(
            (-score_fn(vectors[query_id], vectors[n]), n) for n in candidate_ids
        )[:k]
        results += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(top_k, 1)
        ]
    return results


def test_nearest_embeddings_match_brute_force_on_small_tables(setting):
    rows = read_rows(setting[1], "embeddings", "vec_id", "embedding")
    vectors = {vec_id: np.array(vector or [], float) for vec_id, vector in rows}
    valid_vectors = {
        n: v for n, v in vectors.items() if np.isfinite(v).all() and v.any()
    }
    expected = brute_force_top_k(valid_vectors, 50, 5, cosine)
    assert collect_sorted_rows(jobs.nearest_embeddings(*setting)) == [
        (*row[:3], pytest.approx(row[3], abs=1e-14)) for row in expected
    ]


def test_unclustered_vectors_keep_recall_in_full_shard_with_dense_cluster():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(32_768, 64))
    points[-10_000:] = points[-1] + 0.01 * points[-10_000:]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    candidate_sets = list(PrefixForest(points, 256, 0).candidates(points[:200], 32))
    ground_truth = np.argsort(-points[:200] @ points.T, axis=1)[:, 1:6]
    assert (
        np.mean(
            [
                np.isin(neighbours, candidates)
                for neighbours, candidates in zip(ground_truth, candidate_sets)
            ]
        )
        > 0.9
    )
    assert np.median([len(candidates) for candidates in candidate_sets]) < 0.35 * len(
        points
    )


def test_all_trees_stop_at_the_same_prefix_length():
    points = np.random.default_rng(3).normal(size=(500, 8))
    forest = PrefixForest(points, 6, 0)
    bits = points.astype(np.float32) @ forest.planes > 0
    for query_id, candidates in enumerate(forest.candidates(points[:20], 7)):
        prefix_lengths = np.cumprod(bits == bits[:, [query_id]], axis=2).sum(axis=2)
        depth = max(
            d for d in range(65) if ((prefix_lengths >= d).sum(axis=1) >= 7).sum() >= 3
        )
        assert (
            candidates.tolist()
            == np.flatnonzero((prefix_lengths >= depth).any(axis=0)).tolist()
        )


def test_sharding_and_query_batching_preserve_neighbours(spark):
    points = np.random.default_rng(4).normal(size=(900, 8))
    vectors_df = create_small_df(spark, enumerate(points.tolist()), SCHEMA)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    result_df = approximate_neighbours(
        vectors_df, queries_df, 5, trees=16, shard_rows=300, block_queries=10
    )
    expected = brute_force_top_k(dict(enumerate(points)), 50, 5, cosine)
    assert collect_sorted_rows(result_df, "query_id", "rank", "vec_id") == [
        row[:3] for row in expected
    ]


def test_top_inner_products_match_reference_sql(setting):
    assert_matches_sql(
        jobs.top_inner_products(*setting), setting[1], jobs_sql.TOP_INNER_PRODUCTS
    )


@pytest.mark.parametrize("k", [3, 200])
def test_exact_search_matches_brute_force_across_shards_with_ties(spark, k):
    points = np.random.default_rng(5).integers(-2, 3, size=(600, 3))
    vectors_df = create_small_df(spark, enumerate(points.tolist()), SCHEMA)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = exact_top_k(
        vectors_df, queries_df, k, leaf_rows=4, shard_rows=150, block_queries=16
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        dict(enumerate(points)), 20, k, np.dot
    )


@pytest.mark.parametrize("spread", [1, 1000], ids=["copies", "distinct"])
def test_kd_search_prunes_nodes_by_bound(monkeypatch, spread):
    points = np.random.default_rng(6).integers(spread, size=(4096, 3))
    tree = kd_search.build_tree(np.arange(4096), points, 8)
    original_bound = kd_search.KDNode.bound
    visited = []
    monkeypatch.setattr(
        kd_search.KDNode,
        "bound",
        lambda node, q: visited.append(node) or original_bound(node, q),
    )
    assert (
        len(
            kd_search.find_nearest_neighbours(
                tree, np.array([3, -1, 2]), 5, -1, kd_search.UNBOUNDED
            )
        )
        == 5
    )
    assert len(visited) < 100


@pytest.mark.parametrize("search", [approximate_neighbours, exact_top_k])
def test_search_deduplicates_ids_and_ignores_null_ids(spark, search):
    vectors = [(1, [1.0, 0.0])] * 3 + [
        (2, [1.0, 0.0]),
        (2, [5.0, 5.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = create_small_df(spark, vectors, SCHEMA)
    assert collect_sorted_rows(search(vectors_df, vectors_df, 5)) == [
        (1, 1, 2, 1),
        (2, 1, 1, 1),
    ]


def quantize_vectors(vectors):
    """Return the vectors quantized to arbitrary-precision integers, keyed by id."""
    return {
        vec_id: np.array([math.floor(1024 * Fraction(x)) for x in vector], object)
        for vec_id, vector in vectors
    }


def test_cosine_does_not_overflow_on_large_components(spark):
    vectors_df = create_small_df(
        spark, [(1, [1e300, 0.0]), (2, [2e9, 0.0]), (3, [2e9, 0.0])], SCHEMA
    )
    assert set(
        collect_sorted_rows(approximate_neighbours(vectors_df, vectors_df, 2), "score")
    ) == {(1.0,)}


def test_top_inner_products_round_down_and_keep_large_vectors(spark, tmp_path):
    points = (
        np.random.default_rng(7).normal(scale=0.1, size=(250, 64)).astype(np.float32)
    )
    points[100, 0], points[7, 1], points[8, 2] = 400_000, -3e9, 3e12
    vectors = list(enumerate(points.tolist()))
    result_df = jobs.top_inner_products(
        spark, write_corpus(tmp_path, embeddings=vectors)
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        quantize_vectors(vectors), 100, 10, np.dot
    )


def test_long_overflow_raises_only_for_returned_scores(spark):
    vectors = [
        (0, [1e308, 1e308, 1.0]),
        (1, [-1.0, 0.0, 0.0]),
        (2, [-1e308, -1e308, 0.0]),
    ]
    vectors += [(n, [10.0**n, -(10.0**n), n / 7]) for n in range(3, 300, 20)]
    vectors_df = create_small_df(spark, vectors, SCHEMA)

    def search(k):
        return collect_sorted_rows(
            exact_top_k(
                vectors_df, vectors_df.filter("vec_id = 0"), k, 1024, 2, shard_rows=6
            )
        )

    assert search(15) == brute_force_top_k(quantize_vectors(vectors), 1000, 15, np.dot)
    with pytest.raises(SparkRuntimeException, match="vectors 0 and 1 does not fit"):
        search(16)


def test_shard_is_indexed_once_across_query_batches(spark):
    indexed_row_count = spark.sparkContext.accumulator(0)

    def build_index(shard):
        indexed_row_count.add(len(shard))
        return lambda batch: [
            (n, len(shard), len(batch)) for n in batch["vec_id"].to_pylist()
        ]

    vectors_df = spark.range(300).selectExpr(
        "id vec_id", "array(1D) embedding", "int(id % 3) shard"
    )
    actual = collect_sorted_rows(
        search_shards(
            vectors_df, vectors_df, 3, build_index, pa.int64(), block_queries=10
        )
    )
    assert (
        actual == [(n, 100, 10) for n in range(300)] and indexed_row_count.value == 300
    )


def test_clustered_queries_probe_few_shards_with_high_recall(spark, monkeypatch):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(300, 32)).repeat(20, axis=0) + rng.normal(
        0, 0.2, (6000, 32)
    )
    points[4000:] = points[4000]
    probe_counts = []

    def search_shards_spy(shards_df, queries_df, *args):
        probe_counts.append(queries_df.count())
        return search_shards(shards_df, queries_df, *args)

    monkeypatch.setattr(prefix_forest, "search_shards", search_shards_spy)
    vectors_df = create_small_df(spark, enumerate(points.tolist()), SCHEMA)
    result_df = approximate_neighbours(
        vectors_df, vectors_df.filter("vec_id % 100 = 0"), 5, 8, shard_rows=150
    )
    ground_truth = {
        (query_id, n)
        for query_id, _, n, _ in brute_force_top_k(
            dict(enumerate(points)), 100, 5, cosine
        )
    }
    assert len(
        ground_truth.intersection(collect_sorted_rows(result_df, "query_id", "vec_id"))
    ) >= 0.95 * len(ground_truth)
    assert probe_counts[-1] < 0.2 * 60 * 40


@pytest.mark.parametrize("angle", [0.3, 1.0])
def test_routing_respects_configured_miss_probability(angle):
    rng = np.random.default_rng(9)
    shard_starts = np.sort(np.append(rng.integers(-(2**63), 2**63, 99), -(2**63)))
    num_misses, num_probes = 0, 0
    for query_projections, orthogonal_projections in rng.normal(size=(1000, 2, 64)):
        bits = (
            math.cos(angle) * query_projections
            + math.sin(angle) * orthogonal_projections
            > 0
        )
        signature = int.from_bytes(np.packbits(bits), "big") - 2**63
        shards = select_candidate_shards(
            shard_starts, query_projections, math.cos(angle), miss_chance=0.1
        )
        num_misses += shard_starts.searchsorted(signature) - 1 not in shards
        num_probes += len(shards)
    assert 0 < num_misses < 120 and num_probes < 1000 * 50 * angle
