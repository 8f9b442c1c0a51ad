"""Tests for the additive model against hand-computed values and single-machine reference fits."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from halfstar.models.effects import fit_model, load_model
from halfstar.models.factors import STANDARD_FACTORS, Factor
from halfstar.models.joint import fit_jointly
from halfstar.models.tuning import compute_tuning_curve
from halfstar.operators.frames import estimate_size_bytes, create_small_df
from halfstar.plans import modelling
from halfstar.sources.datasets import SCHEMAS
from halfstar.sources.ratings import load_history, with_features
from halfstar.storage.tables import list_complete_versions, read_table
from tests import brute_force
from tests.comparison import collect_sorted_rows
from tests.inputs import EDGE_CASE_MOVIES, YEAR_2000, YEAR_2001, YEAR_2002

TRAIN = [
    (1, 1, 5.0, YEAR_2000 - 1),
    (1, 2, 3.0, YEAR_2000),
    (1, 3, 4.5, YEAR_2000),
    (2, 1, 4.0, YEAR_2000),
    (2, 3, 2.5, YEAR_2001),
    (3, 1, 4.5, YEAR_2001),
    (3, 2, 1.0, YEAR_2000 - 1),
    (3, 3, 3.5, YEAR_2001),
]
KNOWN_RATING = (2, 2, 2.0, YEAR_2000)
NEW_USER_RATING = (4, 1, 4.0, YEAR_2000)
NEW_MOVIE_RATING = (1, 4, 3.0, YEAR_2001)
NEW_YEAR_RATING = (2, 2, 3.0, YEAR_2002)
EXPECTED_EFFECTS = {
    0: [
        [1, -3 / 2, 0],
        [5 / 6, -3 / 4, -1 / 3],
        [-1 / 20, 1 / 12],
        [-1 / 5, 1 / 15],
        [-23 / 60, 2 / 9, 1 / 30],
    ],
    2: [
        [3 / 5, -3 / 4, 0],
        [43 / 100, -11 / 40, -27 / 100],
        [-69 / 1400, 23 / 1000],
        [-1093 / 2800, 5281 / 28000],
        [-19871 / 112000, 572 / 4375, -9731 / 140000],
    ],
}


def make_features_df(spark, ratings):
    movies_df = create_small_df(spark, EDGE_CASE_MOVIES, SCHEMAS["movies"])
    return with_features(create_small_df(spark, ratings, SCHEMAS["ratings"]), movies_df)


@pytest.fixture(scope="module")
def models(spark):
    return {
        lam: fit_model(make_features_df(spark, TRAIN), lam) for lam in EXPECTED_EFFECTS
    }


@pytest.mark.parametrize("lam", EXPECTED_EFFECTS)
def test_effects_match_hand_computed_values(models, lam):
    assert (models[lam].mu, models[lam].n_ratings) == (3.5, 8)
    for effect_df, expected in zip(
        models[lam].effects.values(), EXPECTED_EFFECTS[lam], strict=True
    ):
        assert [
            effect for *_, effect in collect_sorted_rows(effect_df)
        ] == pytest.approx(expected, abs=1e-14)


def test_any_unseen_factor_level_falls_back_to_global_mean(spark, models):
    predictions_df = models[0].predict(
        make_features_df(
            spark, [KNOWN_RATING, NEW_USER_RATING, NEW_MOVIE_RATING, NEW_YEAR_RATING]
        )
    )
    assert collect_sorted_rows(predictions_df, "fell_back", "prediction") == [
        (False, pytest.approx(11 / 9)),
        *[(True, 3.5)] * 3,
    ]


def test_predictions_are_not_clipped(spark, models):
    with_effects_df = models[0].attach(make_features_df(spark, TRAIN[:1]))
    assert with_effects_df.select(models[0].stages()[2]).first()[0] == pytest.approx(
        16 / 3
    )


def test_model_save_load_round_trip(spark, models, tmp_path):
    models[2].save(str(tmp_path))
    loaded_model = load_model(spark, str(tmp_path))
    assert (loaded_model.mu, loaded_model.lam, tuple(loaded_model.effects)) == (
        3.5,
        2,
        STANDARD_FACTORS,
    )
    assert collect_sorted_rows(loaded_model.as_table()) == collect_sorted_rows(
        models[2].as_table()
    )


def test_loaded_effect_table_size_estimate_is_at_least_file_size(models, tmp_path):
    for factor, effect_df in models[2].save(str(tmp_path)).effects.items():
        files = tmp_path.glob(f"*/factor={factor.name}/*.parquet")
        assert (
            estimate_size_bytes(effect_df)
            >= sum(file.stat().st_size for file in files)
            > 0
        )


def test_any_categorical_column_can_be_a_factor(spark):
    ratings_df = create_small_df(
        spark, [("tv", 4.0), ("tv", 5.0), (None, 1.5)], "device STRING, rating DOUBLE"
    )
    model = fit_model(ratings_df, 0, [Factor("device", "device")])
    assert collect_sorted_rows(model.predict(ratings_df), "prediction") == [
        (1.5,),
        (4.5,),
        (4.5,),
    ]
    with pytest.raises(ValueError):
        fit_model(ratings_df, -1, [Factor("device", "device")])


def test_repeated_refit_does_not_duplicate_feed_messages(spark, odd_dir, tmp_path):
    for _ in range(2):
        modelling.refit_with_feed(spark, odd_dir, str(tmp_path))
    expected_count = len(brute_force.history(odd_dir)) + len(brute_force.feed(odd_dir))
    assert load_model(spark, f"{tmp_path}/model").n_ratings == expected_count
    assert len(list_complete_versions(spark, f"{tmp_path}/model")) == 3


def test_tuning_breaks_ties_by_smallest_lambda_and_never_selects_null_rmse(spark):
    scores = [(0.0, 0.1), (0.0, None), (1.0, 0.7), (1.0, 0.9), (2.0, 0.9), (2.0, 0.7)]
    curve_df = compute_tuning_curve(
        create_small_df(spark, scores, "lam DOUBLE, rmse DOUBLE")
    )
    assert collect_sorted_rows(curve_df, "lam", "mean_rmse", "is_best") == [
        (0, None, False),
        (1, 0.8, True),
        (2, 0.8, False),
    ]


@pytest.mark.parametrize(
    ("session", "data"), [("spark", "small_dir"), ("awkward_spark", "odd_dir")]
)
def test_joint_effects_match_ridge_solution_within_error_bound(
    request, tmp_path, session, data
):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(data)
    ratings = brute_force.history(data_dir)
    design_matrix = pd.concat(
        {
            side: pd.get_dummies(ratings[f"{side}_id"], dtype=float)
            for side in ("movie", "user")
        },
        axis=1,
    )
    x = design_matrix.to_numpy()
    y = (ratings.rating - ratings.rating.mean()).to_numpy()
    expected = np.linalg.solve(x.T @ x + 5 * np.eye(x.shape[1]), x.T @ y)

    actual = (
        modelling.joint_effects(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values(["side", "member_id"])
    )
    report = read_table(spark, f"{tmp_path}/joint_fit").first()
    assert actual.n_ratings.tolist() == x.sum(axis=0).tolist()
    assert (
        report.settled
        and np.abs(actual.effect - expected).max() <= report.error_bound < 0.005
    )


def test_joint_fit_reports_non_convergence_at_max_iterations(spark, small_dir):
    fit = fit_jointly(
        load_history(spark, small_dir), lam=5, tolerance=1e-9, max_iterations=1
    )
    assert (fit.iterations, fit.settled) == (1, False)
