"""Approximate aggregates from fixed-size sketches, avoiding the large shuffles of exact ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
    xxhash64,
)

from halfstar.models.effects import fit_model
from halfstar.sources.datasets import read_dataset
from halfstar.sources.ratings import (
    USER_MOVIE_KEY,
    load_history,
    extract_movie_features,
    with_features,
    with_rating_year,
)
from halfstar.storage.scratch import materialize_with_metrics, resolve_output_folder
from halfstar.storage.tables import write_table

# Log2 of the HyperLogLog bucket counts; the standard errors are 0.6% and 1.2% respectively.
SUMMARY_SKETCH_LG_K = 15
AUDIENCE_SKETCH_LG_K = 13
ERROR_PERCENTILES = (50, 90, 99)
# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
POPULAR_SHARE = 0.002


def approx_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, movies and user-movie pairs, and the matrix density, in one scan."""

    def approx_distinct(column: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, SUMMARY_SKETCH_LG_K))

    counts = load_history(spark, data_dir).agg(
        count("*").alias("n_ratings"),
        approx_distinct(col("user_id")).alias("est_users"),
        approx_distinct(col("movie_id")).alias("est_movies"),
        approx_distinct(xxhash64(*USER_MOVIE_KEY)).alias("est_pairs"),
    )
    return counts.withColumn(
        "est_density", expr("try_divide(est_pairs, double(est_users) * est_movies)")
    )


def build_audience_sketches(prepared_ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and a mergeable HLL ``sketch`` of users per genre string and year."""
    return (
        prepared_ratings.dropna(subset=["rating_year"])
        .groupBy("genres", "rating_year")
        .agg(
            count("*").alias("n_ratings"),
            hll_sketch_agg("user_id", AUDIENCE_SKETCH_LG_K).alias("sketch"),
        )
    )


def estimate_cumulative_audiences(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct users per genre string, using only the sketches."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("genres").orderBy("rating_year")
    )
    estimates = {
        "est_users": hll_sketch_estimate("sketch"),
        "est_users_to_date": hll_sketch_estimate(cumulative_sketch),
    }
    return sketches.withColumns(estimates).drop("sketch")


def approx_audience_sizes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a sketch per genre string and year, and estimate yearly and cumulative audiences."""
    prepared_ratings = with_features(
        load_history(spark, data_dir), read_dataset(spark, data_dir, "movies")
    )
    path = f"{resolve_output_folder(spark, out_dir)}/audience_sketches"
    return estimate_cumulative_audiences(
        write_table(build_audience_sketches(prepared_ratings), path)
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of the model's absolute training error per year."""
    ratings = with_rating_year(load_history(spark, data_dir)).drop("rated_at")
    movie_features = extract_movie_features(read_dataset(spark, data_dir, "movies"))
    quantiles = [percentile / 100 for percentile in ERROR_PERCENTILES]
    yearly_errors = (
        fit_model(ratings, attributes=movie_features)
        .score(ratings, movie_features)
        .groupBy("rating_year")
        .agg(
            count("*").alias("n_ratings"),
            percentile_approx(F.abs("error"), quantiles, QUANTILE_ACCURACY).alias(
                "errors"
            ),
        )
    )
    error_by_percentile = map_from_arrays(lit(list(ERROR_PERCENTILES)), "errors")
    exploded_errors = explode(error_by_percentile).alias("pct", "abs_error")
    return yearly_errors.select("*", exploded_errors).select(
        "rating_year", "pct", "n_ratings", "abs_error"
    )


def approx_popular_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the movies with about 0.2% of all ratings or more, without counting every movie.

    ``freqItems`` returns up to 1,000 candidates with no false negatives. A second scan counts each
    candidate, with all other movies as a single group, to remove the false positives.
    """
    ratings = load_history(spark, data_dir)
    candidates = ratings.freqItems(["movie_id"], POPULAR_SHARE / 2).first()[0]
    is_candidate = expr(f"movie_id IN ({', '.join(map(str, candidates)) or 'NULL'})")
    by_candidate = ratings.groupBy(
        when(is_candidate, col("movie_id")).alias("movie_id")
    )
    counts = by_candidate.agg(count("*").alias("est_ratings"))
    counts, metrics = materialize_with_metrics(counts, n=F.sum("est_ratings"))
    counts = counts.dropna().withColumn("n_total", lit(metrics["n"]).cast("long"))
    return counts.filter(col("est_ratings") / col("n_total") >= POPULAR_SHARE)
