"""Tests for the shuffle and output volume of jobs when broadcast joins are disabled."""

from __future__ import annotations

import json
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from halfstar.models import raters
from halfstar.models.effects import fit_model
from halfstar.models.factors import MOVIE
from halfstar.models.joint import fit_jointly
from halfstar.operators import audiences, correlation
from halfstar.operators.sampling import assign_folds
from halfstar.plans import (
    estimates,
    similarity,
    splits,
    statistics,
    statistics_sql,
    variance,
    variance_sql,
)
from halfstar.sources.ratings import load_history
from halfstar.streaming import activity, results_sql
from tests import brute_force, inputs
from tests.comparison import assert_matches_sql, collect_sorted_rows

NUM_RATINGS = 20_000
METRICS = {
    "Shuffle Write Metrics.Shuffle Records Written": "shuffled",
    "Shuffle Write Metrics.Shuffle Bytes Written": "shuffled_bytes",
    "Shuffle Read Metrics.Total Records Read": "received",
    "Output Metrics.Records Written": "stored",
}


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with auto-broadcast disabled, so ID joins shuffle as they would at scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def metered(spark, tmp_path_factory):
    """Provide a function that runs an action and returns its result and per-task event log metrics."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm

    def run_with_metrics(action):
        log_dir = tmp_path_factory.mktemp("events")
        conf = spark_context.getConf()
        for name in ("compress", "rolling.enabled"):
            conf.set(f"spark.eventLog.{name}", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            uuid.uuid4().hex,
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf,
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            result = action()
            spark_context.listenerBus().waitUntilEmpty()
        finally:
            spark_context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, next(log_dir.glob("[!.]*")).read_text().splitlines())
        task_metrics = pd.json_normalize(
            [e["Task Metrics"] for e in events if "Task Metrics" in e]
        )
        return result, task_metrics.rename(columns=METRICS)

    return run_with_metrics


def test_tile_shuffle_writes_few_bytes_per_rating(session, metered, monkeypatch):
    monkeypatch.setattr(correlation, "_block_count", lambda *sizes: 4)
    tiled_dfs = []
    original_multiply = correlation._multiply

    def multiply_spy(tiled_df, *args):
        tiled_dfs.append(tiled_df)
        return original_multiply(tiled_df, *args)

    monkeypatch.setattr(correlation, "_multiply", multiply_spy)
    # The movie IDs span the full 64-bit range.
    movie_id_expr = "xxhash64(pmod(hash(id), 200)) AS movie_id"
    pairs_df = (
        session.range(120_000)
        .selectExpr("id div 8 AS user_id", movie_id_expr)
        .distinct()
    )
    ratings_df = pairs_df.withColumn(
        "rating", expr("pmod(hash(user_id, movie_id), 5) + 1D")
    )
    actual = correlation.compute_movie_correlations(ratings_df, 2).toPandas()
    assert {*actual.movie_a, *actual.movie_b} == set(ratings_df.toPandas().movie_id)
    _, task_metrics = metered(lambda: tiled_dfs[0].repartition(2, "tile").toArrow())
    assert task_metrics.shuffled_bytes.sum() / 120_000 / 4 < 3


def test_unrated_neighbors_are_shuffled_as_ids_only(session, monkeypatch, tmp_path):
    neighbors_df = session.range(100).selectExpr(
        "id div 20 AS movie_id",
        "id * 7 AS similar_id",
        "abs(sin(id + 1)) AS similarity",
    )
    monkeypatch.setattr(similarity, "movie_partners", lambda _: neighbors_df)
    joined_columns = []
    original_lookup = similarity.lookup

    def lookup_spy(df, lookup_df, keys, *args):
        if keys == ["movie_id"]:
            joined_columns.append(lookup_df.columns)
        return original_lookup(df, lookup_df, keys, *args)

    monkeypatch.setattr(similarity, "lookup", lookup_spy)
    ratings = [(1, 7, 4.0, 0), (2, 7, 2.0, 0), (2, 0, 2.5, 0)]
    feed = [
        (user_id, inputs.utc_timestamp(0), user_id, 0, 3.0, 0) for user_id in (1, 3)
    ]
    input_dir = inputs.write_tables(tmp_path, ratings=ratings, rating_feed=feed)
    actual = collect_sorted_rows(similarity.neighbor_predictions(session, input_dir))
    assert actual == [(1, 3.0, 1, 3.5), (3, 3.0, 0, 2.5)]
    assert joined_columns == [["movie_id", "similar_id"]]


@pytest.fixture(scope="module")
def dense_dir(tmp_path_factory):
    """Write a dense, skewed dataset where one user and one movie each have a third of the ratings."""
    rng = np.random.default_rng(4)
    user_ids, movie_ids = rng.integers(60, size=(2, NUM_RATINGS)) * (
        rng.random((2, NUM_RATINGS)) > 1 / 3
    )
    rating_values = (
        1 + user_ids % 3 + movie_ids % 4 + rng.integers(5, size=NUM_RATINGS)
    ) / 2
    timestamps = rng.choice([inputs.YEAR_2000, inputs.YEAR_2001], NUM_RATINGS)
    ratings = list(
        zip(
            user_ids.tolist(),
            movie_ids.tolist(),
            rating_values.tolist(),
            timestamps.tolist(),
        )
    )
    return inputs.write_tables(
        tmp_path_factory.mktemp("dense"),
        ratings=ratings,
        movies=[(n, f"Movie ({1990 + n % 3})", f"genre {n % 2}") for n in range(55)],
        rating_feed=[(n, inputs.utc_timestamp(0), *ratings[n]) for n in range(50)],
    )


@pytest.fixture
def tasks_of(session, metered, dense_dir):
    """Provide a function that checks a job against its SQL on the dense data and returns task metrics."""

    def run_and_validate(job, sql):
        return metered(
            lambda: assert_matches_sql(job(session, dense_dir), dense_dir, sql)
        )[1]

    return run_and_validate


def test_perfect_fit_has_negligible_rounding_error_in_sum_of_squares(spark):
    ratings_df = spark.range(NUM_RATINGS).selectExpr(
        "id AS movie_id", "3 + sin(id) AS rating"
    )
    assert 0 <= fit_model(ratings_df, 0, [MOVIE]).fitted_squares(ratings_df)[-1] < 1e-20


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(statistics.year_cube, statistics_sql.YEAR_CUBE, id="years"),
        pytest.param(
            statistics.genre_rating_stats,
            statistics_sql.GENRE_RATING_STATS,
            id="genres",
        ),
    ],
)
def test_distinct_user_counts_have_bounded_shuffle_read_per_task(
    spark, metered, monkeypatch, tmp_path, job, sql
):
    monkeypatch.setattr(audiences, "MIN_PIECE_ROWS", 100)
    monkeypatch.setattr(audiences, "MAX_PIECE_ROWS", 1000)
    ratings = [
        (n // 2 if n % 3 else 0, n % 14, 1.0 + n % 5, n * 5000)
        for n in range(NUM_RATINGS)
    ]
    input_dir = inputs.write_tables(
        tmp_path, ratings=ratings, movies=inputs.EDGE_CASE_MOVIES
    )
    _, task_metrics = metered(
        lambda: assert_matches_sql(job(spark, input_dir), input_dir, sql)
    )
    assert (
        task_metrics.received.max() < 3000
        and task_metrics.shuffled.sum() < 1.3 * NUM_RATINGS
    )


def test_error_quantiles_do_not_join_ratings_to_movie_catalog(
    session, metered, dense_dir
):
    actual, task_metrics = metered(
        lambda: collect_sorted_rows(
            estimates.approx_error_quantiles(session, dense_dir)
        )
    )
    assert len(actual) == 6 and task_metrics.shuffled.sum() < 4.5 * NUM_RATINGS
    ratings = brute_force.history(dense_dir)
    errors = (ratings.rating - brute_force.predict(ratings, ratings, [5] * 5)).abs()
    for year, percentile, n_ratings, error in actual:
        year_errors = errors[ratings.rating_year == year]
        assert n_ratings == len(year_errors)
        assert (year_errors < error - 1e-9).mean() * 100 - 0.5 <= percentile
        assert (year_errors <= error + 1e-9).mean() * 100 + 0.5 >= percentile


def test_lambda_estimation_shuffles_ratings_at_most_twice(tasks_of):
    task_metrics = tasks_of(variance.estimated_lambdas, variance_sql.ESTIMATED_LAMBDAS)
    assert task_metrics.shuffled.sum() < 2.5 * NUM_RATINGS


def test_variance_explained_does_not_materialize_ratings(tasks_of):
    task_metrics = tasks_of(
        variance.variance_explained, variance_sql.VARIANCE_EXPLAINED
    )
    assert (
        task_metrics.stored.sum() < NUM_RATINGS / 10
        and task_metrics.shuffled.sum() < 2.5 * NUM_RATINGS
    )


def test_joint_fit_iterations_do_not_shuffle_individual_ratings(
    session, metered, monkeypatch, dense_dir
):
    def fit_movie_effects():
        fit = fit_jointly(load_history(session, dense_dir), 5, 0, max_iterations=2)
        return np.array(collect_sorted_rows(fit.movies))

    baseline_effects, task_metrics = metered(fit_movie_effects)
    assert task_metrics.shuffled.sum() < 2.5 * NUM_RATINGS
    # The most active user now exceeds one packed block, and the others fill several blocks per bucket.
    monkeypatch.setattr(raters, "PACK_ROWS", 3000)
    monkeypatch.setattr(raters, "MIN_SHELF_ROWS", 10_000)
    assert np.allclose(fit_movie_effects(), baseline_effects, rtol=0, atol=1e-9)


def test_daily_counts_expand_to_weekly_windows_only_after_final_shuffle(
    session, metered, tmp_path
):
    feed = [
        (n, inputs.utc_timestamp(0), 1, n, 1.0 + n % 5, n % 3 * 86_400)
        for n in range(5000)
    ]
    input_dir = inputs.write_tables(tmp_path, rating_feed=feed)
    job = activity.stream_trending_movies
    actual_df, task_metrics = metered(lambda: job(session, input_dir))
    assert_matches_sql(actual_df, input_dir, results_sql.TRENDING_MOVIES)
    assert max(task_metrics.shuffled.max(), task_metrics.received.max()) < 1.5 * len(
        feed
    )


def test_fold_assignment_does_not_shuffle_sampling_hashes(spark, metered, dense_dir):
    def measure_fold_assignment(df):
        folds_df = assign_folds(df, splits.build_rating_sampling_spec("fold"), 5)
        actual, task_metrics = metered(lambda: collect_sorted_rows(folds_df))
        return actual, task_metrics.shuffled_bytes.sum() / task_metrics.shuffled.sum()

    train_df = splits.HoldoutSplits(spark, dense_dir).train_ratings
    actual, bytes_per_row = measure_fold_assignment(train_df)
    assert (
        actual
        == measure_fold_assignment(
            train_df.select("user_id", "movie_id", "rating", "rated_at")
        )[0]
    )
    # The sampling hash alone would take 16 bytes per row.
    assert bytes_per_row < 16
