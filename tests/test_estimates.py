"""Tests that approximate results are within their stated tolerance of the exact values."""

from __future__ import annotations

import numpy as np
import pytest

from halfstar.plans import estimates, uncertainty
from tests import brute_force
from tests.comparison import collect_sorted_rows


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def ratings(data_dir):
    return brute_force.history(data_dir)


def test_distinct_counts(spark, data_dir, ratings):
    row = estimates.approx_dataset_summary(spark, data_dir).first()
    exact_counts = [
        ratings.user_id.nunique(),
        ratings.movie_id.nunique(),
        ratings.groupby(["user_id", "movie_id"]).ngroups,
    ]
    assert row.n_ratings == len(ratings)
    assert list(row[1:4]) == pytest.approx(exact_counts, rel=0.03, abs=2)
    assert row.est_density == row.est_pairs / (row.est_users * row.est_movies)


def test_yearly_and_cumulative_audiences(spark, data_dir, ratings):
    expected = []
    for genres, group in ratings[ratings.rating_year > 0].groupby("genres"):
        cumulative_users = set()
        for year, users in group.groupby("rating_year").user_id:
            cumulative_users |= set(users)
            audience_sizes = [
                pytest.approx(n, rel=0.06, abs=2)
                for n in (users.nunique(), len(cumulative_users))
            ]
            expected.append((genres, year, len(users), *audience_sizes))
    assert (
        collect_sorted_rows(
            estimates.approx_audience_sizes(spark, data_dir).fillna("<null>")
        )
        == expected
    )


def test_error_percentiles(spark, data_dir, ratings):
    errors_by_year = (
        (ratings.rating - brute_force.predict(ratings, ratings, [5] * 5))
        .abs()
        .groupby(ratings.rating_year)
    )
    actual = collect_sorted_rows(
        estimates.approx_error_quantiles(spark, data_dir).fillna(-1)
    )
    assert [row[:3] for row in actual] == [
        (year, pct, len(errors))
        for year, errors in errors_by_year
        for pct in (50, 90, 99)
    ]
    for year, pct, _, estimate in actual:
        assert (
            100 * (errors_by_year.get_group(year) < estimate - 1e-9).mean() <= pct + 0.5
        )
        assert (
            100 * (errors_by_year.get_group(year) <= estimate + 1e-9).mean()
            >= pct - 0.5
        )


def test_popular_movies(spark, data_dir, ratings):
    counts = ratings.movie_id.value_counts()
    expected = sorted(
        (movie_id, n, len(ratings))
        for movie_id, n in counts.items()
        if n * 500 >= len(ratings)
    )
    assert (
        collect_sorted_rows(estimates.approx_popular_movies(spark, data_dir))
        == expected
    )


def test_bootstrap_interval_matches_normal_approximation_across_sessions(
    spark, awkward_spark, medium_dir
):
    feed = brute_force.feed(medium_dir)
    squared_errors = (
        feed.rating
        - brute_force.predict(brute_force.history(medium_dir), feed, [5] * 5)
    ) ** 2
    rmse = np.sqrt(squared_errors.mean())
    std_error = np.sqrt(
        ((squared_errors - rmse**2).groupby(feed.user_id).sum() ** 2).sum()
    ) / (2 * len(feed) * rmse)

    row = uncertainty.rmse_bootstrap_interval(spark, medium_dir).first()
    assert (row.n_scored, row.rmse) == (len(feed), pytest.approx(rmse))
    assert row[2:] == pytest.approx(
        (rmse - 1.96 * std_error, rmse + 1.96 * std_error), abs=std_error / 2
    )
    assert tuple(
        uncertainty.rmse_bootstrap_interval(awkward_spark, medium_dir).first()
    ) == pytest.approx(tuple(row))


def test_empty_input_returns_zero_counts(spark, empty_dir):
    assert collect_sorted_rows(estimates.approx_dataset_summary(spark, empty_dir)) == [
        (0, 0, 0, 0, None)
    ]
