"""Measure drift between new and historical ratings, which indicates when to retrain the model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    log2,
    trunc,
    unix_seconds,
    when,
)

from halfstar.functions.dates import utc_date
from halfstar.models.factors import STANDARD_FACTORS
from halfstar.operators.frames import union_all
from halfstar.operators.joins import FactTable, LookupTable
from halfstar.plans.profile import RatingProfile
from halfstar.session import run_concurrently
from halfstar.sources.datasets import read_dataset
from halfstar.sources.ratings import load_history, filter_valid_ratings, with_features
from halfstar.storage.scratch import materialize, materialize_with_metrics

FEATURES = {
    **{factor.name: factor.column for factor in STANDARD_FACTORS},
    "rating": "rating",
}


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly drift of each model feature and of the rating against the history.

    ``divergence`` is the Jensen-Shannon divergence in bits, from 0 to 1. A value missing from a
    month contributes only its historical probability, so the join needs only that month's values.
    """
    movies = read_dataset(spark, data_dir, "movies")
    history_profile = RatingProfile.of(load_history(spark, data_dir), movies)
    tables = (
        history_profile.by_movie,
        history_profile.by_user,
        history_profile.by_rating_year,
        history_profile.by_rating,
    )
    history_counts = union_all(map(_count_by_feature_value, tables)).withColumnRenamed(
        "n", "n_past"
    )

    month = trunc(utc_date(unix_seconds("received_at")), "month")
    feed = with_features(
        filter_valid_ratings(read_dataset(spark, data_dir, "rating_feed")), movies
    ).distinct()
    feed_counts = _count_by_feature_value(
        feed.withColumns({"received_month": month, "n": lit(1)}), "received_month"
    )

    is_rating_feature = col("feature") == "rating"
    (history_counts, metrics), feed_counts = run_concurrently(
        spark,
        lambda: materialize_with_metrics(
            history_counts, size=F.sum(when(is_rating_feature, col("n_past")))
        ),
        lambda: materialize(feed_counts),
    )
    monthly_totals = (
        feed_counts.filter(is_rating_feature)
        .groupBy("received_month")
        .agg(F.sum("n").alias("n_messages"))
    )
    joined = FactTable(feed_counts).join(
        LookupTable(history_counts, ["feature", "value"], nullable=["value"]),
        LookupTable(materialize(monthly_totals), ["received_month"], few_keys=True),
    )

    history_size = lit(metrics["size"]).cast("long")
    n_past = coalesce("n_past", lit(0))
    p = n_past / history_size
    q = col("n") / col("n_messages")
    missing_mass = (history_size - F.sum(n_past)) / history_size
    return joined.groupBy("received_month", "feature", "n_messages").agg(
        count_if(n_past == 0).alias("n_new_values"),
        F.sum(when(n_past == 0, col("n")).otherwise(0)).alias("n_unknown"),
        (
            (
                F.sum(_js_divergence_term(p, q) + _js_divergence_term(q, p))
                + missing_mass
            )
            / 2
        ).alias("divergence"),
    )


def _count_by_feature_value(counts: DataFrame, *keys: str) -> DataFrame:
    """Unpivot the available feature columns and sum ``n`` by keys, ``feature`` and string ``value``."""
    feature_columns = {
        name: column for name, column in FEATURES.items() if column in counts.columns
    }
    stringified = counts.withColumns(
        {name: col(feature_columns[name]).cast("string") for name in feature_columns}
    )
    unpivoted = stringified.unpivot(
        [*keys, "n"], list(feature_columns), "feature", "value"
    )
    return unpivoted.groupBy(*keys, "feature", "value").agg(F.sum("n").alias("n"))


def _js_divergence_term(p: Column, q: Column) -> Column:
    return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))
