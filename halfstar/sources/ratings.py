"""Load, validate and enrich the rating history and feed for reports and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.functions.dates import utc_year
from halfstar.functions.ratings import invalid_reason, is_valid_rating
from halfstar.functions.text import release_year
from halfstar.operators.joins import can_broadcast, lookup
from halfstar.sources.datasets import read_dataset
from halfstar.storage.scratch import materialize

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")
FEATURE_COLUMNS = ("genres", "release_year", "rating_year")
PREPARED_COLUMNS = ("user_id", "movie_id", "rating", *FEATURE_COLUMNS)
USER_MOVIE_KEY = ("user_id", "movie_id")


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return rows with non-null user and movie IDs and a rating in the valid range."""
    return ratings.filter(is_valid_rating())


def filter_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Return rows that fail validation, each with a rejection ``reason``."""
    return ratings.filter(~is_valid_rating()).withColumn("reason", invalid_reason())


def extract_movie_features(movies: DataFrame) -> DataFrame:
    """Extract the catalog features used by the models: ``movie_id, genres, release_year``."""
    return movies.select(
        "movie_id", "genres", release_year("title").alias("release_year")
    )


def with_rating_year(ratings: DataFrame) -> DataFrame:
    """Add ``rating_year``, the UTC calendar year of ``rated_at``."""
    return ratings.withColumn("rating_year", utc_year(col("rated_at")))


def with_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``genres``, ``release_year`` and ``rating_year``, keeping ratings of unmatched movies."""
    return with_rating_year(
        lookup(ratings, extract_movie_features(movies), ["movie_id"])
    )


def prepare_with_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Apply :func:`with_features` to ratings that will be read multiple times.

    The catalog join is materialized only if it needs a shuffle; a broadcast join is cheaper to
    recompute than to store.
    """
    enriched = with_features(ratings, movies)
    return (
        enriched
        if can_broadcast(extract_movie_features(movies))
        else materialize(enriched)
    )


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of the rating history, including duplicates."""
    return filter_valid_ratings(read_dataset(spark, data_dir, "ratings"))


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid feed messages, deduplicated and materialized for reuse."""
    return materialize(_read_valid_feed(spark, data_dir).distinct())


def load_prepared_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating history with feature columns, for jobs that read it multiple times."""
    return prepare_with_features(
        load_history(spark, data_dir), read_dataset(spark, data_dir, "movies")
    )


def load_prepared_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same messages as :func:`load_messages`, with feature columns added."""
    movies = read_dataset(spark, data_dir, "movies")
    return materialize(
        with_features(_read_valid_feed(spark, data_dir), movies).distinct()
    )


def _read_valid_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_ratings(read_dataset(spark, data_dir, "rating_feed")).drop(
        "received_at"
    )
