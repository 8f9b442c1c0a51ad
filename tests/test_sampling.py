"""Tests for stratified holdout sampling and fold assignment."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import pytest

from halfstar.operators import frames, sampling
from halfstar.operators.frames import create_small_df
from halfstar.operators.sampling import (
    SamplingSpec,
    assign_folds,
    flag_holdout,
    flag_cold_start,
    rank_in_strata,
)
from halfstar.plans import splits, splits_sql
from halfstar.storage.tables import read_table
from tests import inputs
from tests.comparison import assert_matches_sql, get_physical_plan, collect_sorted_rows

DRAW = SamplingSpec("score", ["id"], "test")


@pytest.fixture(scope="module")
def scores(spark):
    return spark.range(1003).selectExpr("id", "sin(id) AS score")


@pytest.mark.parametrize("share", [Fraction(1, 10), Fraction(2, 3), Fraction(1)])
def test_holdout_selects_leading_fraction_of_each_stratum(scores, share):
    ranked_rows = rank_in_strata(scores, DRAW).collect()
    assert sorted(Counter(row.stratum for row in ranked_rows).values()) == [
        250,
        251,
        251,
        251,
    ]
    expected = sorted(
        (row.id, row.draw_rank <= math.ceil(share * row.stratum_size))
        for row in ranked_rows
    )
    assert (
        collect_sorted_rows(flag_holdout(scores, DRAW, share), "id", "held_out")
        == expected
    )


def test_sampling_depends_on_seed_and_salt_but_not_partitioning(scores):
    folds = collect_sorted_rows(assign_folds(scores, DRAW, 5))
    assert collect_sorted_rows(assign_folds(scores.repartition(7), DRAW, 5)) == folds
    assert (
        collect_sorted_rows(
            assign_folds(scores, SamplingSpec("score", ["id"], "test", seed=2), 5)
        )
        != folds
    )
    assert (
        collect_sorted_rows(
            assign_folds(scores, SamplingSpec("score", ["id"], "other"), 5)
        )
        != folds
    )


def test_stratum_ranking_avoids_single_partition_sort(scores):
    plan = get_physical_plan(rank_in_strata(scores, DRAW))
    assert "hashpartitioning(_bucket" in plan and "SinglePartition" not in plan


@pytest.mark.parametrize("size", [1, 9, 15, 22, 25])
def test_small_tables_use_fewer_strata(spark, tmp_path, size):
    data_dir = inputs.write_tables(
        tmp_path, ratings=[(n, 1, 0.5 + n * 7 % 10 / 2, n) for n in range(size)]
    )
    assert_matches_sql(
        splits.fold_assignment(spark, data_dir), data_dir, splits_sql.FOLD_ASSIGNMENT
    )


def test_heavily_duplicated_rows_are_ranked_without_sorting(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(sampling, "ROWS_PER_BUCKET", 10)
    monkeypatch.setattr(frames, "RUN_LENGTH", 20)
    holdout_df = splits.stratified_holdout(spark, odd_dir)
    assert "_copies" in get_physical_plan(holdout_df)
    assert_matches_sql(holdout_df, odd_dir, splits_sql.STRATIFIED_HOLDOUT)


@pytest.mark.parametrize("rows_per_bucket", [10, sampling.ROWS_PER_BUCKET])
def test_holdout_cutoff_can_split_duplicate_rows(spark, monkeypatch, rows_per_bucket):
    monkeypatch.setattr(sampling, "ROWS_PER_BUCKET", rows_per_bucket)
    flagged_df = flag_holdout(
        spark.range(301).selectExpr("1 AS id", "2D AS score"), DRAW, Fraction(1, 10)
    )
    assert Counter(row.held_out for row in flagged_df.collect()) == {
        True: 31,
        False: 270,
    }


def test_more_bucket_digits_and_distributed_sums_do_not_change_samples(
    scores, monkeypatch
):
    def collect_samples():
        holdout_df = flag_holdout(scores, DRAW, Fraction(1, 10))
        return collect_sorted_rows(rank_in_strata(scores, DRAW)), collect_sorted_rows(
            holdout_df
        )

    expected = collect_samples()
    monkeypatch.setattr(sampling, "MIN_BUCKET_DIGITS", 9)
    monkeypatch.setattr(sampling, "MAX_ROWS_FOR_LOCAL_SUMS", 0)
    assert collect_samples() == expected


def test_second_holdout_reuses_materialized_files_of_first(scores):
    second_spec = SamplingSpec("score", ["id"], "later")
    fraction = Fraction(1, 10)
    first_df = (
        flag_holdout(scores, DRAW, fraction, [second_spec])
        .filter("NOT held_out")
        .drop("held_out")
    )
    second_df = flag_holdout(first_df, second_spec, fraction)
    assert set(first_df.inputFiles()) <= set(second_df.inputFiles())
    assert collect_sorted_rows(second_df) == collect_sorted_rows(
        flag_holdout(first_df.select(*scores.columns), second_spec, fraction)
    )


@pytest.mark.parametrize("session", ["spark", "awkward_spark"])
def test_nested_holdout_cutoffs_can_split_same_duplicate_rows(request, session):
    df = request.getfixturevalue(session).range(200)
    _, inner_split_df = splits.build_nested_splits(
        df.selectExpr("1L user_id", "1L movie_id", "4D rating", "0L rated_at")
    )
    assert Counter(row.subset for row in inner_split_df.collect()) == {
        "train": 162,
        "test": 18,
    }


def test_train_set_plan_hashes_once_per_split_and_joins_only_for_first_split(
    spark, small_dir
):
    extended_plan = get_physical_plan(
        splits.HoldoutSplits(spark, small_dir).train_ratings, "extended"
    )
    optimized_plan = extended_plan.split("== Optimized Logical Plan ==")[1].split(
        "== Physical Plan =="
    )[0]
    assert optimized_plan.count("md5(") == 2 and optimized_plan.count("Join ") == 2


def test_cold_start_checks_each_key_independently(spark):
    rows = [
        (1, 1, False),
        (2, 2, False),
        (1, 2, True),
        (3, 1, True),
        (3, 2, True),
        (1, 3, True),
    ]
    flagged_df = flag_cold_start(
        create_small_df(spark, rows, "user INT, movie INT, held_out BOOLEAN"),
        ["user", "movie"],
    )
    assert collect_sorted_rows(flagged_df.filter("cold"), "user", "movie") == [
        (1, 3),
        (3, 1),
        (3, 2),
    ]
    assert flagged_df.count() == len(rows)


def test_invalid_sampling_parameters_raise_value_error(scores):
    with pytest.raises(ValueError):
        flag_holdout(scores, DRAW, Fraction(0))
    with pytest.raises(ValueError):
        assign_folds(scores, DRAW, 1)


def test_written_subsets_match_returned_split_after_rerun(spark, odd_dir, tmp_path):
    first_run_df = splits.train_test_split(spark, odd_dir, str(tmp_path))
    splits.train_test_split(spark, odd_dir, str(tmp_path))
    for subset in ("train", "test"):
        assert collect_sorted_rows(
            read_table(spark, f"{tmp_path}/{subset}"), *first_run_df.columns
        ) == collect_sorted_rows(first_run_df.filter(first_run_df.subset == subset))
