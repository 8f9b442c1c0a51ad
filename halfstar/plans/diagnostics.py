"""Error analysis of the additive model on new ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    inline,
    lit,
    log2,
    struct,
)

from halfstar.functions.integers import power_of_ten
from halfstar.functions.metrics import desc_rounded, mae, rmse
from halfstar.functions.ratings import LIKED_RATING_THRESHOLD, clip_to_scale
from halfstar.operators.frames import union_all
from halfstar.operators.joins import FactTable
from halfstar.operators.merge import get_latest_records
from halfstar.operators.ordering import top_k
from halfstar.operators.quantiles import with_median
from halfstar.plans.modelling import (
    fit_history_model,
    fit_model_and_load_messages,
    score_messages,
)
from halfstar.session import run_concurrently
from halfstar.sources.ratings import (
    FEATURE_COLUMNS,
    USER_MOVIE_KEY,
    load_prepared_messages,
)
from halfstar.storage.scratch import materialize

TOP_K = 10


def fallback_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare global-mean and partial-effect fallback on new ratings, with and without clipping."""
    model, feed = fit_model_and_load_messages(spark, data_dir)
    known_effects = [
        coalesce(f"{factor.name}_effect", lit(0.0)) for factor in model.effects
    ]
    policies = {"mean": col("prediction"), "partial": sum(known_effects, model.mean)}

    def score_policy(policy: str, clipped: bool) -> Column:
        error = col("rating") - (
            clip_to_scale(policies[policy]) if clipped else policies[policy]
        )
        return struct(
            lit(policy).alias("policy"),
            lit(clipped).alias("clipped"),
            count("*").alias("n_scored"),
            rmse(error).alias("rmse"),
            mae(error).alias("mae"),
        )

    scores = [
        score_policy(policy, clipped)
        for policy in policies
        for clipped in (False, True)
    ]
    return (
        model.predict(feed).agg(array(*scores).alias("scores")).select(inline("scores"))
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics on new ratings by genre string, release year and rating year."""
    string_features = [col(name).cast("string") for name in FEATURE_COLUMNS]
    scored = score_messages(spark, data_dir).select(
        "error", "fell_back", *string_features
    )
    segments = scored.unpivot(
        ["error", "fell_back"], list(FEATURE_COLUMNS), "dimension", "segment"
    )
    error = col("error")
    return segments.groupBy("dimension", "segment").agg(
        count("*").alias("n_scored"),
        count_if("fell_back").alias("n_fallback"),
        avg(error).alias("mean_error"),
        mae(error).alias("mae"),
        rmse(error).alias("rmse"),
    )


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMSE with and without regularization, bucketed by past user and movie rating counts."""
    unregularized, regularized, feed = run_concurrently(
        spark,
        lambda: fit_history_model(spark, data_dir, lam=0),
        lambda: fit_history_model(spark, data_dir),
        lambda: load_prepared_messages(spark, data_dir),
    )
    errors = {
        "rmse_plain": col("rating")
        - coalesce(unregularized.stages("plain_")[-1], unregularized.mean),
        "rmse_shrunk": col("rating")
        - coalesce(regularized.stages()[-1], regularized.mean),
    }
    support_buckets = [
        power_of_ten(col(f"{entity}_support")).alias(f"{entity}_band")
        for entity in ("user", "movie")
    ]
    joined = FactTable(feed).join(*unregularized.sides("plain_"), *regularized.sides())
    scores = [rmse(error).alias(name) for name, error in errors.items()]
    return joined.groupBy(*support_buckets).agg(count("*").alias("n_scored"), *scores)


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calibration by summarizing actual new ratings per half-star prediction bucket."""
    prediction_bucket = (floor(2 * col("prediction") + 0.5) / 2).alias(
        "predicted_stars"
    )
    scored = score_messages(spark, data_dir).filter(~col("fell_back"))
    counts = scored.groupBy(prediction_bucket, "rating").agg(
        count("*").alias("n"), F.sum("prediction").alias("predicted")
    )
    counts = with_median(counts, ["predicted_stars"], "rating", "n", "median")
    n = col("n")
    is_close = F.abs(col("rating") - col("predicted_stars")) <= 0.5
    return counts.groupBy("predicted_stars").agg(
        F.sum(n).alias("n_scored"),
        (F.sum("predicted") / F.sum(n)).alias("mean_prediction"),
        (F.sum(n * col("rating")) / F.sum(n)).alias("mean_rating"),
        F.max("median").alias("median_rating"),
        (F.sum(n * is_close.cast("int")) / F.sum(n)).alias("close_share"),
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG and precision at ``TOP_K`` for the ranking of each user's newly rated movies."""
    scored = score_messages(spark, data_dir).select(
        "message_id", *USER_MOVIE_KEY, "rating", "prediction"
    )
    latest_ratings = materialize(
        get_latest_records(scored, USER_MOVIE_KEY, ["message_id"]).drop("message_id")
    )
    discounted_gain = col("rating") / log2(col("place") + 1)
    predicted_top_k = top_k(
        latest_ratings, ["user_id"], [desc_rounded("prediction"), "movie_id"], TOP_K
    )
    ideal_top_k = top_k(latest_ratings, ["user_id"], [desc("rating")], TOP_K)
    is_liked = (col("rating") >= LIKED_RATING_THRESHOLD).cast("int")
    metric_inputs = [
        latest_ratings.select(*USER_MOVIE_KEY),
        predicted_top_k.select(
            "user_id", discounted_gain.alias("gain"), is_liked.alias("liked")
        ),
        ideal_top_k.select("user_id", discounted_gain.alias("ideal_gain")),
    ]
    user_metrics = (
        union_all(metric_inputs)
        .groupBy("user_id")
        .agg(
            count("movie_id").alias("n_movies"),
            (F.sum("gain") / F.sum("ideal_gain")).alias("ndcg"),
            avg("liked").alias("liked_share"),
        )
    )
    return user_metrics.filter("n_movies >= 2")
