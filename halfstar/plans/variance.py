"""Variance decomposition of the ratings and estimation of their irreducible noise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    posexplode,
    sqrt,
    try_divide,
    try_subtract,
    var_samp,
    when,
)

from halfstar.functions.dates import SECONDS_PER_DAY
from halfstar.models.effects import MEAN, fit_model
from halfstar.sources.datasets import read_dataset
from halfstar.sources.ratings import (
    USER_MOVIE_KEY,
    load_history,
    extract_movie_features,
    with_rating_year,
)

# Variances below this threshold are treated as floating-point error.
VARIANCE_TOLERANCE = 1e-12


def variance_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of variance explained as each unregularized effect is added."""
    explained_share = when(col("varies"), 1 - col("residual_ss") / col("squares")[0])
    return _compute_stage_sums_of_squares(spark, data_dir).select(
        "stage",
        "factor",
        "n_values",
        "residual_ss",
        explained_share.alias("explained_share"),
    )


def estimated_lambdas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each effect's optimal lambda from a single fit, as a cheap check on tuning.

    Under a random-effects model, the optimal lambda is the ratio of the residual variance within a
    factor's levels to the variance between them. Both are estimated by one-way ANOVA.
    ``lam`` is null for a factor whose levels vary no more than expected by chance.
    """
    n_ratings = col("n_ratings")
    n_levels = col("n_values")
    within_variance = try_divide("residual_ss", n_ratings - n_levels)
    excess_ss = col("effect_ss") - (n_levels - 1) * within_variance
    between_variance = try_divide(
        excess_ss, n_ratings - col("squared_sizes") / n_ratings
    )
    return (
        _compute_stage_sums_of_squares(spark, data_dir)
        .filter("stage > 0")
        .select(
            "factor",
            "n_values",
            within_variance.alias("within_variance"),
            between_variance.alias("between_variance"),
            when(
                between_variance > VARIANCE_TOLERANCE,
                within_variance / between_variance,
            ).alias("lam"),
        )
    )


def rating_noise_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rating noise from repeat ratings of the same movie by the same user.

    ``noise_sd`` is a lower bound on the RMSE of any model that uses only the user and the movie.
    Pairs are bucketed by the time between their first and last rating, after dropping exact
    duplicates.
    """
    ratings = load_history(spark, data_dir).dropna(subset=["rated_at"]).distinct()
    pair_stats = ratings.groupBy(*USER_MOVIE_KEY).agg(
        (count("*") - 1).alias("repeats"),
        var_samp("rating").alias("variance"),
        (F.min("rating") < F.max("rating")).cast("int").alias("changed"),
        (try_subtract(F.max("rated_at"), F.min("rated_at")) / SECONDS_PER_DAY).alias(
            "days"
        ),
    )
    days, repeats = col("days"), col("repeats")
    span_bucket = (
        when(days < 1, "under_a_day")
        .when(days < 365, "under_a_year")
        .otherwise("longer")
    )
    return (
        pair_stats.filter(repeats > 0)
        .groupBy(span_bucket.alias("span"))
        .agg(
            count("*").alias("n_pairs"),
            avg("changed").alias("changed_share"),
            sqrt(F.sum(repeats * col("variance")) / F.sum(repeats)).alias("noise_sd"),
        )
    )


def _compute_stage_sums_of_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residual and effect sums of squares and group sizes per unregularized model stage.

    Every row also includes ``squares``, the residual sums of squares of all stages, and ``varies``,
    which is false if all ratings are equal.
    """
    ratings = with_rating_year(load_history(spark, data_dir))
    movie_features = extract_movie_features(read_dataset(spark, data_dir, "movies"))
    model = fit_model(ratings, lam=0, attributes=movie_features)
    totals = ratings.agg(
        lit(model.fitted_squares(ratings, movie_features)).alias("squares"),
        (F.min("rating") < F.max("rating")).alias("varies"),
    )
    stages = totals.select("*", posexplode("squares").alias("stage", "residual_ss"))
    factor_stats = (
        model.as_table()
        .groupBy("factor")
        .agg(
            count("*").alias("n_values"),
            F.sum("n_ratings").alias("n_ratings"),
            F.sum(F.pow("n_ratings", 2)).alias("squared_sizes"),
            F.sum(col("n_ratings") * F.pow("effect", 2)).alias("effect_ss"),
        )
    )
    factor_names = lit([MEAN, *[factor.name for factor in model.effects]])
    return stages.withColumn("factor", factor_names[col("stage")]).join(
        factor_stats, "factor"
    )
