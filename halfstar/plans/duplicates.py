"""Deduplicate movies listed under multiple ids, so that each movie gets a single effect."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    regexp_replace,
    struct,
    trim,
    when,
)

from halfstar.operators.joins import lookup
from halfstar.sources.datasets import read_dataset
from halfstar.sources.ratings import load_history
from halfstar.storage.scratch import materialize, resolve_output_folder, tidies_up
from halfstar.storage.tables import write_tables

YEAR_SUFFIX_PATTERN = r"\([0-9]{4}\) *+\z"


@tidies_up
def merge_duplicate_movies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge movies with the same title and year, and remap their ratings to the most-rated id.

    Matching ignores case, extra spaces and Unicode composition; a title without a year is never
    merged. Writes ``movie_id_mapping``, ``merged_movies`` and ``merged_ratings``, and returns each
    movie with its canonical id (``kept_id``) and the statistics of its duplicate group.
    """
    movies = read_dataset(spark, data_dir, "movies")
    ratings = load_history(spark, data_dir)
    id_mapping = materialize(_with_canonical_ids(movies, ratings))
    duplicate_ids = materialize(
        id_mapping.filter("movie_id != kept_id").select("movie_id", "kept_id")
    )
    remapped_ratings = lookup(ratings, duplicate_ids, ["movie_id"]).withColumn(
        "movie_id", coalesce("kept_id", "movie_id")
    )
    tables = {
        "movie_id_mapping": id_mapping.select("movie_id", "kept_id"),
        "merged_movies": movies.join(duplicate_ids, "movie_id", "left_anti"),
        "merged_ratings": remapped_ratings.drop("kept_id"),
    }
    merged_ratings = write_tables(resolve_output_folder(spark, out_dir), tables)[
        "merged_ratings"
    ]
    group_stats = merged_ratings.groupBy(col("movie_id").alias("kept_id")).agg(
        count("*").alias("merged_ratings"),
        count_distinct("user_id").alias("merged_users"),
        avg("rating").alias("merged_mean"),
    )
    report = lookup(id_mapping, materialize(group_stats), ["kept_id"])
    return report.fillna(0, ["merged_ratings", "merged_users"])


def _with_canonical_ids(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return ``movie_id, kept_id, group_size, n_ratings``; rating count ties go to the lowest id."""
    rating_counts = ratings.groupBy("movie_id").agg(count("*").alias("n_ratings"))
    normalized = movies.select("movie_id", _normalized_title().alias("name")).join(
        rating_counts, "movie_id", "left"
    )
    normalized = materialize(normalized.fillna(0, ["n_ratings"]))
    most_rated_id = min_by("movie_id", struct(-col("n_ratings"), "movie_id"))
    groups = (
        normalized.dropna(subset="name")
        .groupBy("name")
        .agg(most_rated_id.alias("kept_id"), count("*").alias("group_size"))
    )
    return lookup(
        normalized, materialize(groups.filter("group_size > 1")), ["name"]
    ).select(
        "movie_id",
        coalesce("kept_id", "movie_id").alias("kept_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        "n_ratings",
    )


def _normalized_title() -> Column:
    """Return ``title`` in lowercase NFC with spaces collapsed, or null if it has no year suffix."""

    def normalize_and_lowercase(titles: pa.Array) -> pa.Array:
        # Spark has no built-in function for Unicode normalization.
        normalized = [
            t and unicodedata.normalize("NFC", t).lower() for t in titles.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    title_with_year = when(col("title").rlike(YEAR_SUFFIX_PATTERN), trim("title"))
    return arrow_udf(normalize_and_lowercase, "string")(
        regexp_replace(title_with_year, "  +", " ")
    )
