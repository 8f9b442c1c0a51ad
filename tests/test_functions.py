"""Tests for column expressions."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import array, col

from halfstar.functions.dates import utc_year
from halfstar.functions.metrics import mae, rmse, shrunk_mean
from halfstar.functions.ratings import clip_to_scale
from halfstar.functions.text import genre_names, release_year, split_fixed
from halfstar.operators.frames import create_small_df
from tests.inputs import YEAR_2000


@pytest.fixture(params=["spark", "awkward_spark"])
def check(request):
    """Return a helper asserting that an expression maps each key of ``cases`` to its value.

    Parametrized to run against both Spark sessions.
    """

    def assert_cases(column_fn, data_type, cases):
        input_df = create_small_df(
            request.getfixturevalue(request.param), zip(cases), f"x {data_type}"
        )
        assert dict(input_df.select("x", column_fn(col("x"))).collect()) == cases

    return assert_cases


def test_release_year_requires_four_ascii_digits_before_last_character(check):
    cases = {
        "A (1995)": 1995,
        "A [2001]": 2001,
        "0007)": 7,
        "A (2003\U0001f3ac": 2003,
        **dict.fromkeys(
            ["1999", "A (1999) ", "A ( 999)", "A (-999)", "A (１９９９)", "", None]
        ),
    }
    check(release_year, "STRING", cases)


def test_year_is_extracted_in_utc(check):
    check(
        utc_year,
        "BIGINT",
        {
            YEAR_2000 - 1: 1999,
            YEAR_2000: 2000,
            0: 1970,
            -1: 1969,
            None: None,
            2**62: None,
        },
    )


def test_split_fixed_pads_missing_fields_and_keeps_remainder(check):
    cases = {
        "1::A::B::C": ["1", "A", "B::C"],
        "1:::A": ["1", ":A", ""],
        "": ["", "", ""],
    }
    check(lambda text: array(*split_fixed(text, "::", 3)), "STRING", cases)


def test_genre_names_are_trimmed_lowercased_and_deduplicated(check):
    check(
        genre_names,
        "STRING",
        {" Drama |drama||(none)|": ["drama", "(none)"], "": [], None: None},
    )


def test_clip_to_scale_clips_values_and_preserves_nulls(check):
    check(clip_to_scale, "DOUBLE", {0.1: 0.5, 3.3: 3.3, 7.0: 5.0, None: None})


def test_error_metrics_are_null_if_any_prediction_is_null(spark):
    errors_df = create_small_df(
        spark, [(1, 1.0), (1, -7.0), (2, 1.0), (2, None)], "model INT, e DOUBLE"
    )
    metrics_df = errors_df.groupBy("model").agg(
        rmse(col("e")), mae(col("e")), shrunk_mean("e", 2)
    )
    assert sorted(map(tuple, metrics_df.collect())) == [
        (1, 5.0, 4.0, -1.5),
        (2, None, None, 0.25),
    ]
