"""Confidence intervals for model metrics, clustered by user as a user's errors are correlated."""

from __future__ import annotations

import math
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    percentile,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from halfstar.plans.modelling import fit_model_and_load_messages, score_messages
from halfstar.session import get_shuffle_partitions

NUM_RESAMPLES = 400
# Percentile bounds and normal z-score for a 95% confidence interval.
LOW, HIGH = 0.025, 0.975
Z_SCORE_95 = 1.96
# P(X <= k) for a Poisson variable with mean 1; larger values have probability below 1e-9.
POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def rmse_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for the RMSE on new ratings by bootstrapping users."""
    by_user = score_messages(spark, data_dir).groupBy("user_id")
    user_errors = by_user.agg(
        count("*").alias("n"), F.sum(F.pow("error", 2)).alias("squares")
    )
    resamples = (
        _poisson_bootstrap(user_errors)
        .groupBy("resample")
        .agg(
            expr("sum(times * n) AS n"),
            expr("sqrt(try_divide(sum(times * squares), sum(times * n))) AS rmse"),
        )
    )
    is_original = col("resample") == 0
    resampled_rmse = when(~is_original, col("rmse"))
    interval = resamples.agg(
        F.max(when(is_original, col("n"))).alias("n_scored"),
        F.max(when(is_original, col("rmse"))).alias("rmse"),
        percentile(resampled_rmse, LOW).alias("rmse_low"),
        percentile(resampled_rmse, HIGH).alias("rmse_high"),
    )
    return interval.filter("n_scored > 0")


def effect_gain_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each effect's reduction in mean squared error, with a 95% confidence interval.

    Successive stages of the regularized model are compared on the same new ratings: those predicted
    without fallback. An interval that includes zero means the gain is not statistically significant.
    """
    model, messages = fit_model_and_load_messages(spark, data_dir)
    squared_errors = [
        F.pow(col("rating") - prediction, 2) for prediction in model.stages()
    ]
    factor_names = [factor.name for factor in model.effects]
    gains = [
        F.sum(before - after).alias(name)
        for name, (before, after) in zip(factor_names, pairwise(squared_errors))
    ]
    non_fallback_predictions = model.predict(messages).filter(~col("fell_back"))
    user_gains = non_fallback_predictions.groupBy("user_id").agg(
        count("*").alias("n"), *gains
    )

    n, gain = col("n").cast("double"), col("gain")
    mean_gain = F.sum(gain) / F.sum(n)
    sum_squared_deviations = (
        F.sum(gain * gain)
        - 2 * mean_gain * F.sum(n * gain)
        + mean_gain * mean_gain * F.sum(n * n)
    )
    standard_error = sqrt(greatest(sum_squared_deviations, lit(0.0))) / F.sum(n)
    margin = when(count("*") > 1, Z_SCORE_95 * standard_error)
    return (
        user_gains.unpivot("n", factor_names, "factor", "gain")
        .groupBy("factor")
        .agg(
            F.sum("n").alias("n_scored"),
            mean_gain.alias("mse_gain"),
            (mean_gain - margin).alias("gain_low"),
            (mean_gain + margin).alias("gain_high"),
        )
    )


def _poisson_bootstrap(users: DataFrame) -> DataFrame:
    """Return one row per user and ``resample``, with its Poisson bootstrap weight in ``times``.

    Resample 0 is the original sample, with every weight 1. Other weights come from a hash of the
    user and resample, so they are deterministic and do not require a list of all users.
    """
    # Spark would coalesce this small input into one task, unaware that explode will multiply it.
    users = users.repartition(get_shuffle_partitions(users.sparkSession), "user_id")
    resampled = users.withColumn(
        "resample", explode(sequence(lit(0), lit(NUM_RESAMPLES)))
    )
    resampled = resampled.withColumn(
        "chance", xxhash64("user_id", "resample") / 2.0**64 + 0.5
    )
    weight = sum((col("chance") > p).cast("int") for p in POISSON_CDF)
    return resampled.withColumn(
        "times", when(col("resample") == 0, 1).otherwise(weight)
    )
