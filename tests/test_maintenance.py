"""Tests for model release cycles, point-in-time totals and movie deduplication."""

from __future__ import annotations

import datetime
import random

import pandas as pd
import pytest

from halfstar.models.effects import load_model
from halfstar.plans import duplicates, releases
from halfstar.storage.tables import list_complete_versions, read_table
from tests import brute_force, inputs
from tests.comparison import collect_sorted_rows

MONTHS = [datetime.date(2001, month, 1) for month in (1, 2, 4)]


@pytest.fixture(scope="module")
def monthly_dir(tmp_path_factory):
    """Write a dataset where a highly rated movie appears in the first month, with no later drift."""
    ratings = [
        (user, movie, 1.0 + movie, 0) for user in range(20) for movie in range(2)
    ]
    month_starts = [
        (month - datetime.date(1970, 1, 1)).days * 86_400 for month in MONTHS
    ]
    feed = [
        (
            100 * n + user,
            inputs.utc_timestamp(start + user * 127_326),
            user,
            2,
            5 - user % 2 / 2,
            0,
        )
        for n, start in enumerate(month_starts)
        for user in range(20 if n != 1 else 1)
    ]
    feed += [feed[0], (999, inputs.utc_timestamp(0), None, 1, 3.0, 0)]
    data_dir = tmp_path_factory.mktemp("monthly")
    return inputs.write_tables(data_dir, ratings=ratings, rating_feed=feed)


def reference_decisions(data_dir):
    history = brute_force.history(data_dir)
    feed = brute_force.feed(data_dir)
    month_numbers, serving_version = feed.index // 100 + 1, 1
    train_sets = {
        n: pd.concat([history, feed[month_numbers < n]]).reset_index()
        for n in (1, 2, 3)
    }
    for version, month in enumerate(MONTHS, 1):
        holdout = feed[month_numbers == version]
        serving_rmse, candidate_rmse = (
            brute_force.rmse(
                holdout.rating, brute_force.predict(train_sets[n], holdout, [5] * 5)
            )
            for n in (serving_version, version)
        )
        sizes = (len(train_sets[version]), len(holdout))
        errors = map(pytest.approx, (serving_rmse, candidate_rmse))
        yield month, serving_version, version, *sizes, *errors, candidate_rmse < 0.9 * serving_rmse
        serving_version = (
            version if candidate_rmse < 0.9 * serving_rmse else serving_version
        )


def test_interrupted_release_cycle_resumes_and_promotes_only_above_min_gain(
    awkward_spark, monthly_dir, tmp_path, monkeypatch
):
    spark = awkward_spark
    original_write_table = releases.write_table

    def fail_before_second_decision(df, path):
        if path.endswith("2001-02-01"):
            raise InterruptedError
        return original_write_table(df, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(releases, "write_table", fail_before_second_decision)
        releases.retrain_and_promote(spark, monthly_dir, str(tmp_path), min_gain=0.1)
    actual = collect_sorted_rows(
        releases.retrain_and_promote(spark, monthly_dir, str(tmp_path), min_gain=0.1)
    )
    assert actual == list(reference_decisions(monthly_dir))
    assert [row[-1] for row in actual] == [False, True, False]
    assert load_model(spark, f"{tmp_path}/serving_model").n_ratings == 60
    for subdir in ("candidates", "decisions"):
        assert len(list_complete_versions(spark, f"{tmp_path}/{subdir}/*")) == 3


def test_no_model_is_released_without_rating_history(spark, tmp_path):
    data_dir = inputs.write_tables(
        tmp_path, rating_feed=[(1, inputs.utc_timestamp(0), 1, 1, 3.0, 0)]
    )
    assert releases.retrain_and_promote(spark, data_dir).count() == 0


def test_duplicate_movies_are_merged_without_losing_ratings(spark, tmp_path):
    titles = [
        " CAFÉ  Noir (1999) ",
        "café noir (1999)",
        "Café Noir (1999)",
        "Cafe Noir (1999)",
    ]
    titles += ["Café Noir", "Café Noir", None, None, "X (2000)\n", "X (2000)\n"]
    movies = [(n, title, f"genre {n}") for n, title in enumerate(titles)]
    ratings = [
        (1, 1, 4.0, 0),
        (1, 2, 2.0, 0),
        (1, 0, 9.0, 0),
        (1, 3, 1.0, None),
        (2, 77, 3.0, 0),
    ]
    data_dir = inputs.write_tables(tmp_path / "in", movies=movies, ratings=ratings)
    for _ in range(2):
        actual = collect_sorted_rows(
            duplicates.merge_duplicate_movies(spark, data_dir, f"{tmp_path}/out")
        )
    assert actual == [
        *[(n, 1, 3, min(n, 1), 2, 1, 3.0) for n in range(3)],
        (3, 3, 1, 1, 1, 1, 1.0),
        *[(n, n, 1, 0, 0, 0, None) for n in range(4, 10)],
    ]

    def read_output_rows(table_name, *columns):
        return collect_sorted_rows(
            read_table(spark, f"{tmp_path}/out/{table_name}"), *columns
        )

    assert read_output_rows("movie_id_mapping") == [row[:2] for row in actual]
    assert read_output_rows("merged_movies") == [movies[1], *movies[3:]]
    assert read_output_rows("merged_ratings", "movie_id", "rating") == [
        (1, 2),
        (1, 4),
        (3, 1),
        (77, 3),
    ]
