"""Prepare the model input table, audit its sources, and keep stored tables up to date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from halfstar.functions.ratings import is_in_rating_range
from halfstar.operators.joins import lookup
from halfstar.operators.merge import get_latest_records, upsert
from halfstar.sources.datasets import read_dataset
from halfstar.sources.lines import parse_valid_movies, get_rejected_movies
from halfstar.sources.ratings import (
    USER_MOVIE_KEY,
    PREPARED_COLUMNS,
    RATING_COLUMNS,
    load_history,
    filter_invalid_ratings,
    extract_movie_features,
    filter_valid_ratings,
    with_features,
)
from halfstar.storage.scratch import materialize, resolve_output_folder
from halfstar.storage.tables import read_or_build, write_tables

# Sort order for selecting a user's latest rating of a movie. History rows have no message ID, so
# feed messages take precedence when timestamps tie.
RATING_PRECEDENCE = ("rated_at", "message_id", "rating")
HALF_STAR = 0.5


def prepare_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid ratings with their genres, release year and rating year; quarantine the rest."""
    ratings = read_dataset(spark, data_dir, "ratings")
    movies = read_dataset(spark, data_dir, "movies")
    tables = {
        "prepared_ratings": with_features(filter_valid_ratings(ratings), movies).select(
            *PREPARED_COLUMNS
        ),
        "quarantine/ratings": filter_invalid_ratings(ratings),
    }
    return write_tables(resolve_output_folder(spark, out_dir), tables)[
        "prepared_ratings"
    ]


def rating_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count history rows with nulls, invalid rating values, unmatched movies or duplicates.

    The history is scanned once and rolled up from distinct rows to user-movie pairs to movies, so
    the catalog is joined to one row per movie.
    """
    user, movie, rating, row_count = (
        col(name) for name in ("user_id", "movie_id", "rating", "copies")
    )
    checks = {
        "all_rows": lit(True),
        "null_user": user.isNull(),
        "null_movie": movie.isNull(),
        "null_rating": rating.isNull(),
        "null_time": col("rated_at").isNull(),
        "off_scale": ~is_in_rating_range(rating),
        "off_step": is_in_rating_range(rating) & (rating % HALF_STAR != 0),
    }
    distinct_rows = (
        read_dataset(spark, data_dir, "ratings")
        .groupBy(*RATING_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    per_pair = distinct_rows.groupBy(*USER_MOVIE_KEY).agg(
        *[
            F.sum(when(condition, row_count)).alias(name)
            for name, condition in checks.items()
        ],
        F.sum(row_count - 1).alias("extra_copy"),
        when(user.isNotNull() & movie.isNotNull(), F.sum(row_count) - 1).alias(
            "extra_for_pair"
        ),
    )
    metrics = [*checks, "extra_copy", "extra_for_pair"]
    per_movie = per_pair.groupBy("movie_id").agg(
        *[F.sum(name).alias(name) for name in metrics]
    )

    catalog_ids = read_dataset(spark, data_dir, "movies").select(
        "movie_id", lit(True).alias("listed")
    )
    unmatched_count = when(movie.isNotNull() & col("listed").isNull(), col("all_rows"))
    per_movie = per_movie.join(catalog_ids, "movie_id", "left").withColumn(
        "unlisted_movie", unmatched_count
    )
    metrics.append("unlisted_movie")

    totals = per_movie.agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in metrics]
    )
    return (
        totals.withColumn("total", col("all_rows"))
        .unpivot("total", metrics, "finding", "n_rows")
        .select("finding", "n_rows", try_divide("n_rows", "total").alias("share"))
    )


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List movies that are not in the catalog, unrated, or missing a year or genres.

    Returns one row per movie and gap, with the movie's rating count.
    """
    rating_counts = (
        load_history(spark, data_dir)
        .groupBy("movie_id")
        .agg(count("*").alias("n_ratings"))
    )
    catalog = extract_movie_features(read_dataset(spark, data_dir, "movies"))
    movies = catalog.withColumn("listed", lit(True)).join(
        rating_counts, "movie_id", "full"
    )
    in_catalog = col("listed").isNotNull()
    gaps = array(
        when(~in_catalog, "unlisted"),
        when(col("n_ratings") == 0, "unrated"),
        when(in_catalog & col("release_year").isNull(), "no_year"),
        when(in_catalog & (coalesce("genres", lit("")) == ""), "no_genres"),
    )
    return (
        movies.fillna({"n_ratings": 0})
        .select("movie_id", explode(gaps).alias("gap"), "n_ratings")
        .dropna(subset=["gap"])
    )


def upsert_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored table of the latest rating per user and movie.

    The table is initialized from the history if it doesn't exist yet. Each row keeps its source
    message ID, so a late or duplicate delivery never overwrites a newer rating.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    history = load_history(spark, data_dir).withColumn(
        "message_id", lit(None).cast("long")
    )
    existing = read_or_build(
        spark,
        f"{output_dir}/current_ratings",
        lambda: get_latest_records(history, USER_MOVIE_KEY, RATING_PRECEDENCE),
    )

    feed = read_dataset(spark, data_dir, "rating_feed")
    merged = upsert(
        existing,
        filter_valid_ratings(feed).select(*existing.columns),
        USER_MOVIE_KEY,
        RATING_PRECEDENCE,
    )
    written = write_tables(
        output_dir,
        {"current_ratings": merged, "quarantine/feed": filter_invalid_ratings(feed)},
    )
    origin = when(col("message_id").isNull(), "history").otherwise("feed")
    return written["current_ratings"].select(*RATING_COLUMNS, origin.alias("origin"))


def get_catalog_corrections(lines: DataFrame) -> DataFrame:
    """Return the latest valid line for each movie, as ``movie_id, title, genres``."""
    latest = get_latest_records(parse_valid_movies(lines), ["movie_id"], ["line_id"])
    return latest.select("movie_id", "title", "genres")


def upsert_movie_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert corrections and new movies from ``movie_lines`` into the stored catalog.

    The catalog is initialized from ``movies`` if it doesn't exist yet. ``outcome`` compares each
    movie with that baseline, so a rerun returns the same result.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    movies = read_dataset(spark, data_dir, "movies")
    lines = read_dataset(spark, data_dir, "movie_lines")
    existing = read_or_build(spark, f"{output_dir}/catalog", lambda: movies)
    corrections = get_catalog_corrections(lines)
    tables = {
        "catalog": existing.join(corrections, "movie_id", "left_anti").unionByName(
            corrections
        ),
        "quarantine/catalog_lines": get_rejected_movies(lines),
    }
    merged = write_tables(output_dir, tables)["catalog"]

    baseline = movies.select("movie_id", struct("title", "genres").alias("before"))
    outcome = (
        when(col("before").isNull(), "inserted")
        .when(
            _null_safe_equal("before.title", "title")
            & _null_safe_equal("before.genres", "genres"),
            "unchanged",
        )
        .otherwise("updated")
    )
    return merged.join(baseline, "movie_id", "left").select(
        *merged.columns, outcome.alias("outcome")
    )


def restate_prepared_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill catalog corrections into the stored prepared ratings and return the changed rows.

    Each corrected movie's rows are unconditionally overwritten with its latest correction, so the
    job is idempotent and safe to rerun after an interruption or with more lines. Changes are
    reported relative to ``movies``.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    movies = read_dataset(spark, data_dir, "movies")
    existing = read_or_build(
        spark,
        f"{output_dir}/prepared_ratings",
        lambda: with_features(load_history(spark, data_dir), movies).select(
            *PREPARED_COLUMNS
        ),
    )

    corrections = get_catalog_corrections(read_dataset(spark, data_dir, "movie_lines"))
    old_features = extract_movie_features(movies).toDF(
        "movie_id", "old_genres", "old_release_year"
    )
    new_features = extract_movie_features(corrections).toDF(
        "movie_id", "new_genres", "new_release_year"
    )
    is_changed = ~(
        _null_safe_equal("old_genres", "new_genres")
        & _null_safe_equal("old_release_year", "new_release_year")
    )
    corrected_movies = new_features.join(old_features, "movie_id", "left").withColumn(
        "corrected", lit(True)
    )

    joined = lookup(existing, materialize(corrected_movies), ["movie_id"])
    updates = {
        name: when(col("corrected"), col(f"new_{name}")).otherwise(col(name))
        for name in ("genres", "release_year")
    }
    tables = {
        "prepared_ratings": joined.withColumns(updates).select(*PREPARED_COLUMNS),
        "restated_ratings": joined.filter(is_changed).select(
            *USER_MOVIE_KEY,
            "rating",
            "rating_year",
            "old_genres",
            "new_genres",
            "old_release_year",
            "new_release_year",
        ),
    }
    return write_tables(output_dir, tables)["restated_ratings"]


def _null_safe_equal(left: str, right: str) -> Column:
    return col(left).eqNullSafe(col(right))
