"""Fit effect models on the full history, save them, and use them to score new ratings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from halfstar.models.effects import DEFAULT_LAMBDA, EffectModel, fit_model, load_model
from halfstar.models.joint import fit_jointly
from halfstar.operators.frames import create_small_df, union_all
from halfstar.session import run_concurrently
from halfstar.sources.datasets import read_dataset
from halfstar.sources.ratings import (
    USER_MOVIE_KEY,
    load_history,
    load_messages,
    extract_movie_features,
    load_prepared_messages,
    with_rating_year,
)
from halfstar.storage.scratch import resolve_output_folder, tidies_up
from halfstar.storage.tables import table_exists, write_table

log = logging.getLogger(__name__)

JOINT_TOLERANCE = 0.004


def fit_ratings_model(
    ratings: DataFrame, movies: DataFrame, lam: float = DEFAULT_LAMBDA
) -> EffectModel:
    """Fit the five-effect model on valid ratings that are not yet joined to their movies."""
    return fit_model(
        with_rating_year(ratings), lam, attributes=extract_movie_features(movies)
    )


def fit_history_model(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA
) -> EffectModel:
    """Fit the five-effect model on the full history."""
    return fit_ratings_model(
        load_history(spark, data_dir), read_dataset(spark, data_dir, "movies"), lam
    )


def fit_model_and_load_messages(
    spark: SparkSession, data_dir: str, lam: float = DEFAULT_LAMBDA
) -> tuple[EffectModel, DataFrame]:
    """Fit the model on the history and concurrently load the new ratings to score."""
    model, feed = run_concurrently(
        spark,
        lambda: fit_history_model(spark, data_dir, lam),
        lambda: load_prepared_messages(spark, data_dir),
    )
    return model, feed


def score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the regularized model's ``prediction``, ``fell_back`` and ``error`` to each new rating."""
    model, feed = fit_model_and_load_messages(spark, data_dir)
    return model.score(feed)


def predict_from_saved(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Add a saved model's ``lam``, ``prediction`` and ``fell_back`` to each new rating.

    Does not read the rating history or modify the saved model.
    """
    model = load_model(spark, model_dir)
    predicted = model.predict(load_prepared_messages(spark, data_dir))
    return predicted.withColumn("lam", lit(model.lam).cast("double"))


def sequential_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the mean and the five unregularized effect tables that models 1 to 6 share."""
    return fit_history_model(spark, data_dir, lam=0).as_table()


def regularized_effects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = DEFAULT_LAMBDA,
) -> DataFrame:
    """Fit, save and return the mean and the five effect tables regularized by ``lam``."""
    model = fit_history_model(spark, data_dir, lam)
    return model.save(f"{resolve_output_folder(spark, out_dir)}/model").as_table()


def staged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new rating with all six unregularized models, without a cold-start fallback."""
    model, feed = fit_model_and_load_messages(spark, data_dir, lam=0)
    stage_columns = [
        prediction.alias(f"model_{stage}")
        for stage, prediction in enumerate(model.stages(), 1)
    ]
    return model.attach(feed).select("message_id", "rating", *stage_columns)


def score_new_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lam: float = DEFAULT_LAMBDA,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the new ratings with the model saved in ``model_dir`` and write the predictions.

    If ``model_dir`` is None, first fit a model on the history with ``lam`` and save it as
    ``scoring_model``. Scoring never overwrites ``model`` in the output folder.
    """
    folder = resolve_output_folder(spark, out_dir)
    if model_dir is None:
        model, feed = fit_model_and_load_messages(spark, data_dir, lam)
        predicted = model.save(f"{folder}/scoring_model").predict(feed)
    else:
        predicted = predict_from_saved(spark, data_dir, model_dir)
    predictions = predicted.select(
        "message_id", *USER_MOVIE_KEY, "rating", "prediction", "fell_back"
    )
    return write_table(predictions, f"{folder}/predictions")


def refit_with_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain the saved model with the new ratings and report the change in each effect.

    The new model is fitted from scratch rather than updated incrementally, so a rerun cannot
    double-count a message. It is saved as the next version, and the previous version is retained.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/model"
    history = load_history(spark, data_dir)
    movies = read_dataset(spark, data_dir, "movies")
    old_model, new_model = run_concurrently(
        spark,
        lambda: fit_ratings_model(history, movies),
        lambda: fit_ratings_model(
            union_all([history, load_messages(spark, data_dir)]), movies
        ),
    )
    if not table_exists(spark, path):
        old_model = old_model.save(path)
    new_model = new_model.save(path)

    old_effects = old_model.as_table().selectExpr(
        "factor", "factor_value", "-n_ratings AS n_ratings", "effect AS old_effect"
    )
    return (
        union_all([old_effects, new_model.as_table()])
        .groupBy("factor", "factor_value")
        .agg(
            F.sum("n_ratings").alias("n_added"),
            F.max("old_effect").alias("old_effect"),
            F.max("effect").alias("new_effect"),
        )
    )


@tidies_up
def joint_effects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit movie and user effects jointly until convergence; write diagnostics to ``joint_fit``."""
    fit = fit_jointly(load_history(spark, data_dir), DEFAULT_LAMBDA, JOINT_TOLERANCE)
    diagnostics = (fit.iterations, fit.settled, fit.error_bound)
    level = logging.INFO if fit.settled else logging.WARNING
    log.log(
        level, "joint fit: %d iterations, settled: %s, error at most %g", *diagnostics
    )
    report = create_small_df(
        spark, [diagnostics], "iterations INT, settled BOOLEAN, error_bound DOUBLE"
    )
    write_table(report, f"{resolve_output_folder(spark, out_dir)}/joint_fit")
    return union_all(
        effects.selectExpr(
            f"'{side}' AS side", f"{side}_id AS member_id", "n_ratings", "effect"
        )
        for side, effects in (("movie", fit.movies), ("user", fit.users))
    )
