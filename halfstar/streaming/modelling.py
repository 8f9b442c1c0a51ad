"""Streaming jobs that score incoming ratings and incrementally update model effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_seconds, year

from halfstar.functions.dates import utc_date
from halfstar.models.effects import DEFAULT_LAMBDA, EffectModel, load_model
from halfstar.models.factors import STANDARD_FACTORS
from halfstar.operators.frames import union_all
from halfstar.operators.totals import (
    deviation_sum,
    pooled_mean,
    roll_up_totals,
    aggregate_totals,
)
from halfstar.plans.modelling import fit_history_model
from halfstar.sources.datasets import read_dataset
from halfstar.sources.ratings import (
    RATING_COLUMNS,
    load_history,
    filter_valid_ratings,
    with_features,
)
from halfstar.storage.scratch import resolve_output_folder
from halfstar.storage.tables import read_or_build, read_table, table_exists
from halfstar.streaming.ingest import PREPARED_FEED_SCHEMA
from halfstar.streaming.online import OnlineModel
from halfstar.streaming.runner import (
    AVAILABLE_NOW,
    Intake,
    read_raw_feed_stream,
    read_message_stream,
    run_stream,
)
from halfstar.streaming.sinks import AppendTable, KeyedTable

ONLINE_PREDICTIONS_SCHEMA = ", ".join(
    [
        f"batch_id BIGINT, {PREPARED_FEED_SCHEMA}, prediction DOUBLE, fell_back BOOLEAN",
        *[f"{f.name}_effect DOUBLE, {f.name}_support BIGINT" for f in STANDARD_FACTORS],
    ]
)


def stream_movie_effects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = AVAILABLE_NOW,
) -> DataFrame:
    """Update the global mean and regularized movie effects, starting from historical ratings."""
    folder = resolve_output_folder(spark, out_dir)
    history_totals = aggregate_totals(load_history(spark, data_dir), "movie_id")
    read_or_build(spark, f"{folder}/history_movie_totals", lambda: history_totals)
    feed_totals = aggregate_totals(
        read_message_stream(spark, data_dir, intake), "movie_id"
    )
    table = _open_feed_totals_table(spark, folder)
    run_stream(feed_totals, table.upsert, f"{folder}/checkpoints/movie_effects", intake)
    return current_movie_effects(spark, folder)


def current_movie_effects(
    spark: SparkSession, out_dir: str, lam: float = DEFAULT_LAMBDA
) -> DataFrame:
    """Return the movie effects as of the last committed batch. Safe to call while the stream runs.

    Every message changes the global mean and therefore every effect. The stream stores only counts
    and sums, which change just for the movies in a batch, and the effects are derived on read.
    """
    history_totals = read_table(spark, f"{out_dir}/history_movie_totals")
    all_totals = history_totals.unionByName(
        _open_feed_totals_table(spark, out_dir).read()
    )
    mu = all_totals.agg(pooled_mean()).first()[0]
    return roll_up_totals(all_totals, "movie_id").select(
        "movie_id",
        col("n").alias("n_ratings"),
        lit(mu).cast("double").alias("mu"),
        (deviation_sum(mu) / (col("n") + lam)).alias("effect"),
    )


def stream_daily_rmse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = AVAILABLE_NOW,
) -> DataFrame:
    """Score incoming ratings with a saved model and track daily error metrics and fallback counts.

    The model is fitted on historical ratings on the first run. It is saved separately from the
    model that other jobs overwrite, so every day is scored with the same model.
    """
    folder = resolve_output_folder(spark, out_dir)
    model = _saved_model(spark, data_dir, f"{folder}/daily_errors_model")
    daily_errors_table = KeyedTable(
        spark,
        f"{folder}/daily_errors",
        "received_day DATE, n_scored BIGINT, n_fallback BIGINT, errors DOUBLE, squares DOUBLE, "
        "mean_error DOUBLE, rmse DOUBLE",
        ["received_day"],
        derived={
            "mean_error": expr("errors / n_scored"),
            "rmse": expr("sqrt(squares / n_scored)"),
        },
        bucket_by=year("received_day"),
    )

    def update_daily_errors(batch_df: DataFrame, batch_id: int) -> None:
        scored = model.score(
            with_features(batch_df, read_dataset(spark, data_dir, "movies"))
        )
        increments = scored.select(
            utc_date(unix_seconds("received_at")).alias("received_day"),
            lit(1).alias("n_scored"),
            col("fell_back").cast("int").alias("n_fallback"),
            col("error").alias("errors"),
            F.pow("error", 2).alias("squares"),
        )
        daily_errors_table.add(increments, batch_id)

    run_stream(
        read_message_stream(spark, data_dir, intake),
        update_daily_errors,
        f"{folder}/checkpoints/daily_errors",
        intake,
    )
    return daily_errors_table.read().drop("errors", "squares")


def stream_online_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = AVAILABLE_NOW,
) -> DataFrame:
    """Predict each micro-batch, then update all five effects from it; return the predictions.

    The initial model is fitted on historical ratings. Each batch reads and upserts effects only
    for the users and movies it contains. Each prediction is stored with its component effects.
    """
    folder = resolve_output_folder(spark, out_dir)
    initial_model = _saved_model(spark, data_dir, f"{folder}/online_model/start")
    model = OnlineModel(initial_model, f"{folder}/online_model")
    predictions_table = AppendTable(
        spark, f"{folder}/online_predictions", ONLINE_PREDICTIONS_SCHEMA
    )

    def predict_and_update(batch_df: DataFrame, batch_id: int) -> None:
        messages = batch_df.dropna(subset="message_id").select(
            "message_id", *RATING_COLUMNS
        )
        if not messages.isEmpty():
            with_batch_id = messages.withColumn("batch_id", lit(batch_id).cast("long"))
            features = with_features(
                with_batch_id, read_dataset(spark, data_dir, "movies")
            )
            predictions = predictions_table.append(
                model.before(batch_df, batch_id).predict(features), batch_id
            )
            model.learn(predictions, batch_id)

    valid_ratings = filter_valid_ratings(read_raw_feed_stream(spark, data_dir, intake))
    stream = union_all(
        [valid_ratings.dropDuplicates(["message_id"]), model.id_effects(valid_ratings)]
    )
    checkpoint_dir = f"{folder}/checkpoints/online_model"
    run_stream(stream, predict_and_update, checkpoint_dir, intake, feeds_itself=True)
    return predictions_table.read().select(
        "batch_id", "message_id", "rating", "prediction", "fell_back"
    )


def _saved_model(spark: SparkSession, data_dir: str, path: str) -> EffectModel:
    """Load the model at ``path``, or fit one on historical ratings and save it there if missing."""
    if table_exists(spark, path):
        return load_model(spark, path)
    return fit_history_model(spark, data_dir).save(path)


def _open_feed_totals_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{folder}/feed_movie_totals",
        "movie_id BIGINT, n BIGINT, stars DOUBLE",
        ["movie_id"],
    )
