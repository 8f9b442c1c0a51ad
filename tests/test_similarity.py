"""Tests for movie correlations and Jaccard similarity between users."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from halfstar.operators import correlation, set_similarity, tile_product
from halfstar.operators.correlation import compute_movie_correlations
from halfstar.operators.frames import create_small_df
from halfstar.operators.set_similarity import (
    generate_candidate_pairs,
    find_similar_sets,
)
from halfstar.plans import similarity
from tests import brute_force
from tests.comparison import collect_sorted_rows


@pytest.fixture(scope="module")
def matrix():
    """Return a sparse user-by-movie rating matrix.

    Three movies are rated by every user, two users rate every movie, and one movie has
    constant ratings.
    """
    rng = np.random.default_rng(5)
    is_rated = rng.random((400, 40)) < 0.1
    is_rated[:, :3] = is_rated[:2] = True
    ratings = rng.integers(1, 11, is_rated.shape) / 2
    ratings[:, 5] = 3.3
    return pd.DataFrame(np.where(is_rated, ratings, np.nan))


@pytest.mark.parametrize("ratings_per_task", [300, 1_000_000])
@pytest.mark.parametrize("min_common", [2, 7])
def test_correlations_match_pandas_regardless_of_tiling(
    spark, matrix, monkeypatch, min_common, ratings_per_task
):
    monkeypatch.setattr(tile_product, "PRODUCTS_PER_STEP", 50)
    rows = [
        (user, movie, rating)
        for (user, movie), rating in matrix.stack().dropna().items()
    ]
    ratings_df = create_small_df(
        spark, rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE"
    )
    actual = compute_movie_correlations(
        ratings_df, min_common, ratings_per_task
    ).collect()

    expected_corr = matrix.corr(min_periods=min_common)
    is_rated = matrix.notna().astype(int)
    common_counts = is_rated.T @ is_rated
    expected = [
        (a, b, common_counts[a][b], pytest.approx(expected_corr[a][b], abs=1e-12))
        for a, b in itertools.combinations(matrix, 2)
        if pd.notna(expected_corr[a][b])
    ]
    assert sorted((min(a, b), max(a, b), n, r) for a, b, n, r in actual) == expected


@pytest.fixture
def traffic(monkeypatch):
    """Record (input rows, max shards per tile, output rows) for each ``_multiply`` call."""
    call_stats = []
    original_multiply = correlation._multiply

    def multiply_spy(routed_df, shards, min_common):
        moments_df = original_multiply(routed_df, shards, min_common)
        call_stats.append((routed_df.count(), max(shards), moments_df.count()))
        return moments_df

    monkeypatch.setattr(correlation, "_multiply", multiply_spy)
    return call_stats


def test_heavy_user_adds_no_candidate_pairs_in_tiles_sharded_by_popular_movies(
    spark, traffic
):
    popular_movies_df = spark.range(6000).selectExpr(
        "id div 2 AS user_id", "id % 2 AS movie_id"
    )
    heavy_user_df = spark.range(2000).selectExpr("-1", "id")
    other_users_df = spark.range(20_000).selectExpr("10000 + id", "id % 2000")
    rating_expr = expr("pmod(hash(user_id, movie_id), 5) + 1D")
    ratings_df = (
        popular_movies_df.union(heavy_user_df)
        .union(other_users_df)
        .withColumn("rating", rating_expr)
    )
    assert collect_sorted_rows(
        compute_movie_correlations(ratings_df, 10, 2000), "n_common"
    ) == [(3001,)]
    ((_, max_shards, output_count),) = traffic
    assert max_shards == output_count == 3


def test_routed_rows_per_rating_do_not_grow_with_input_size(spark, traffic):
    for n_users in (50, 500):
        ratings_df = spark.range(n_users * 60).selectExpr(
            "id div 60 AS user_id",
            "id * 7 % 200 AS movie_id",
            "id % 7 / 2 + 1 AS rating",
        )
        compute_movie_correlations(ratings_df, 2, 2000)
    (small_routed_count, _, _), (large_routed_count, max_shards, _) = traffic
    assert max_shards > 1 and large_routed_count / 499 <= 1.01 * small_routed_count / 49


@pytest.mark.parametrize("max_blocks, is_by_user", [(32, False), (3, True)])
def test_splitting_oversized_sparse_tiles_at_most_doubles_emitted_pairs(
    spark, traffic, monkeypatch, max_blocks, is_by_user
):
    monkeypatch.setattr(correlation, "MAX_BLOCKS", max_blocks)
    movie_id_expr = "bigint(pow(pmod(hash(id), 10000) / 10000, 2) * 1500) AS movie_id"
    pairs_df = (
        spark.range(40_000).selectExpr("id div 20 AS user_id", movie_id_expr).distinct()
    )
    ratings_df = pairs_df.withColumn(
        "rating", expr("pmod(hash(user_id, movie_id), 5) + 1D")
    )

    def collect_correlations(ratings_per_task):
        rows = compute_movie_correlations(ratings_df, 10, ratings_per_task).collect()
        return sorted((min(a, b), max(a, b), n, round(r, 12)) for a, b, n, r in rows)

    assert collect_correlations(1_000_000) == collect_correlations(15_000)
    (_, _, unsplit_count), (_, max_shards, split_count) = traffic
    assert (
        (max_shards > 1) == is_by_user
        and 500 < unsplit_count <= split_count <= 2 * unsplit_count < 10_000
    )


def brute_force_similar_pairs(sets, min_size):
    """Return all pairs of sets with at least ``min_size`` items and Jaccard similarity >= 0.5."""
    eligible_users = sorted(user for user in sets if len(sets[user]) >= min_size)
    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in itertools.combinations(eligible_users, 2)
    ]
    return {
        (a, b, n_common, n_common / n_union)
        for a, b, n_common, n_union in overlaps
        if 2 * n_common >= n_union
    }


def test_similar_users_match_brute_force(spark, medium_dir):
    expected = brute_force_similar_pairs(
        brute_force.history(medium_dir).groupby("user_id").movie_id.agg(set).to_dict(),
        20,
    )
    actual = collect_sorted_rows(similarity.approx_similar_users(spark, medium_dir))
    assert expected and actual == sorted(expected)


def make_user_movie_df(spark, sets):
    rows = [(user, movie) for user, movies in sets.items() for movie in movies]
    return create_small_df(spark, rows, "user_id BIGINT, movie_id BIGINT")


@pytest.mark.parametrize("session", ["spark", "awkward_spark"])
def test_finds_pairs_at_threshold_regardless_of_set_size(request, session, monkeypatch):
    monkeypatch.setattr(set_similarity, "MOVIES_PER_PIECE", 20)
    rng, sets = random.Random(1), {}
    for user in range(0, 200, 2):
        n_common = 20 + user
        sampled_movies = rng.sample(range(100, 100_000), 32 + 2 * user)
        shared = {*range(8), *sampled_movies[: n_common - 8]}
        exclusive = sampled_movies[n_common - 8 :]
        split_index = rng.choice([0, n_common // 2, rng.randrange(n_common)])
        sets[user], sets[user + 1] = shared | {*exclusive[:split_index]}, shared | {
            *exclusive[split_index:]
        }
    sets |= {
        -1: sets[0],
        500: sets[0],
        501: sets[1],
        502: set(range(19)),
        503: set(range(19)),
    }
    expected = brute_force_similar_pairs(sets, 20)
    actual_df = find_similar_sets(
        make_user_movie_df(request.getfixturevalue(session), sets), 0.5, 20
    )
    assert len(expected) == 109 and collect_sorted_rows(actual_df) == sorted(expected)


def test_shared_popular_movies_generate_few_candidate_pairs(spark):
    rng = random.Random(2)
    sets = {user: {*range(10), *rng.sample(range(10, 310), 12)} for user in range(1500)}
    candidates_df = generate_candidate_pairs(
        make_user_movie_df(spark, sets).selectExpr("*", "22L AS size"), 0.5
    )
    candidate_pairs = set(collect_sorted_rows(candidates_df, "a", "b"))
    true_pairs = {p[:2] for p in brute_force_similar_pairs(sets, 20)}
    assert (
        true_pairs
        and true_pairs <= candidate_pairs
        and len(candidate_pairs) < 0.01 * 1500 * 1499 / 2
    )
