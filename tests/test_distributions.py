"""Tests for exact quantiles and histograms."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from halfstar.operators.frames import create_small_df
from halfstar.operators.histogram import HistogramSpec, compute_histograms
from halfstar.operators.quantiles import NUM_BUCKETS, Distribution
from tests.comparison import collect_sorted_rows

QUARTILES = [0, 0.25, 0.5, 0.75, 1]
STARS = [5.0, 3.0, 4.5, 4.0, 2.5, 4.5, 1.0, 3.5]


def make_single_column_df(spark, values):
    return create_small_df(spark, zip(values), "x DOUBLE")


def test_quartiles_interpolate_and_ignore_null_and_non_finite_values(spark):
    df = make_single_column_df(spark, [*STARS, None, float("nan"), float("inf")])
    assert Distribution.of(df, "x", (0.5, 5)).quantiles(QUARTILES) == [
        1,
        2.875,
        3.75,
        4.5,
        5,
    ]


@pytest.mark.parametrize("bounds", [None, (0.0, 1.0), (100.0, 101.0)])
def test_continuous_quantiles_are_exact_regardless_of_bounds_hint(spark, bounds):
    values = np.random.default_rng(0).lognormal(sigma=3, size=20_001)
    distribution = Distribution.of(
        make_single_column_df(spark, values.tolist()), "x", bounds
    )
    assert len(distribution.slices) <= NUM_BUCKETS + 1
    assert distribution.quantiles(QUARTILES) == np.quantile(values, QUARTILES).tolist()


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(-1e6, 1e6), min_size=1, max_size=30))
def test_quantiles_match_numpy(spark, values):
    actual = Distribution.of(make_single_column_df(spark, values), "x").quantiles(
        QUARTILES
    )
    assert actual == pytest.approx(np.quantile(values, QUARTILES).tolist())


def test_bins_are_centred_and_closed_on_the_right(spark):
    bins_df = compute_histograms(
        [
            HistogramSpec(
                "stars", make_single_column_df(spark, [*STARS, None]), col("x"), 5
            )
        ]
    )
    assert collect_sorted_rows(bins_df, "lower_edge", "upper_edge", "n") == [
        (0.5, 1.5, 1),
        (1.5, 2.5, 1),
        (2.5, 3.5, 2),
        (3.5, 4.5, 3),
        (4.5, 5.5, 1),
    ]


def test_histograms_handle_empty_bins_constant_values_and_all_null_input(spark):
    samples = {"gap": [0.0, 3.0], "constant": [2.0, 2.0], "empty": [None]}
    bins_df = compute_histograms(
        [
            HistogramSpec(name, make_single_column_df(spark, values), col("x"), 4)
            for name, values in samples.items()
        ]
    )
    assert collect_sorted_rows(bins_df, "chart", "bin", "n") == [
        ("constant", 0, 2),
        ("gap", 0, 1),
        ("gap", 1, 0),
        ("gap", 2, 0),
        ("gap", 3, 1),
    ]


def test_histogram_spec_rejects_single_bin(spark):
    with pytest.raises(ValueError):
        HistogramSpec("stars", make_single_column_df(spark, STARS), col("x"), 1)
