"""Ingest raw text files and zip archives into typed tables, quarantining invalid input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit, substring_index, when

from halfstar.functions.text import release_year
from halfstar.operators.frames import union_all
from halfstar.operators.joins import lookup
from halfstar.operators.merge import get_latest_records
from halfstar.sources.archives import list_members, read_member_lines, read_archives
from halfstar.sources.datasets import read_dataset
from halfstar.sources.lines import (
    parse_valid_movies,
    parse_valid_ratings,
    has_part_files,
    movie_columns,
    movie_reject_reason,
    rating_columns,
    rating_reject_reason,
    read_lines,
    get_rejected_movies,
    get_rejected_ratings,
)
from halfstar.sources.ratings import RATING_COLUMNS
from halfstar.storage.scratch import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
    tidies_up,
)
from halfstar.storage.tables import write_table, write_tables

RATINGS_MEMBER = "ratings.dat"
MOVIES_MEMBER = "movies.dat"
ARCHIVE_TABLES = ("movie_ratings", "quarantine/archives", "quarantine/archive_lines")
REJECT_COLUMNS = ("member_name", "raw_line", "reason")


def load_rating_files(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Load a folder of rating text files into table ``ratings`` and quarantine invalid lines."""
    lines = read_lines(spark.read, folder, has_part_files(spark, folder))
    tables = {
        "ratings": parse_valid_ratings(lines).select(*RATING_COLUMNS),
        "quarantine/rating_lines": get_rejected_ratings(lines),
    }
    return write_tables(resolve_output_folder(spark, out_dir), tables)["ratings"]


def load_movie_files(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Load a folder of movie text files into table ``movies`` and quarantine invalid lines."""
    lines = read_lines(spark.read, folder)
    tables = {
        "movies": parse_valid_movies(lines)
        .drop("file_name")
        .withColumn("release_year", release_year("title")),
        "quarantine/movie_lines": get_rejected_movies(lines),
    }
    return write_tables(resolve_output_folder(spark, out_dir), tables)["movies"]


def rating_line_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each rejected rating line with its source file and reason, to be fixed upstream."""
    rejects = get_rejected_ratings(read_dataset(spark, data_dir, "rating_lines"))
    return write_table(
        rejects,
        f"{resolve_output_folder(spark, out_dir)}/quarantine/rating_line_rejects",
    )


@tidies_up
def archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List the zip members in a folder with sizes and line counts, and flag corrupt archives."""
    valid_members, corrupt_archives = _split_corrupt_archives(
        list_members(read_archives(spark, folder))
    )
    members = union_all(
        [valid_members, corrupt_archives.distinct().withColumn("readable", lit(False))]
    )
    return members.select("archive_id", "member_name", "readable", "n_bytes", "n_lines")


@tidies_up
def ingest_archives(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Extract a folder of zip archives and write every rating with its movie's title and genres.

    Movie records may come from any archive and are deduplicated to the most recently fetched one.
    Corrupt archives and rejected lines go to quarantine tables.
    """
    lines = read_member_lines(
        read_archives(spark, folder), [RATINGS_MEMBER, MOVIES_MEMBER]
    )
    parsed, corrupt_archives = _split_corrupt_archives(_parse_lines(lines))

    movie_lines = parsed.filter("NOT is_rating AND reason IS NULL").withColumns(
        movie_columns()
    )
    latest_movies = get_latest_records(
        movie_lines, ["movie_id"], ["archive_id", "archive_name", "block", "line"]
    )
    movies = materialize(latest_movies.select("movie_id", "title", "genres"))
    ratings = parsed.filter("is_rating AND reason IS NULL").select(*RATING_COLUMNS)
    rejects = parsed.dropna(subset="reason").select(
        *corrupt_archives.columns, *REJECT_COLUMNS
    )

    tables = dict(
        zip(
            ARCHIVE_TABLES,
            (lookup(ratings, movies, ["movie_id"]), corrupt_archives, rejects),
        )
    )
    return write_tables(resolve_output_folder(spark, out_dir), tables)["movie_ratings"]


def _split_corrupt_archives(extracted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the materialized rows of fully readable archives, and the archive of each read error."""
    rows, metrics = materialize_with_metrics(
        extracted, broken=count_if(~col("readable"))
    )
    corrupt_archives = rows.filter("NOT readable").select("archive_id", "archive_name")
    if metrics["broken"]:
        corrupt_archives = materialize(corrupt_archives)
        rows = lookup(
            rows, corrupt_archives.select("archive_name"), ["archive_name"], "left_anti"
        )
    return rows, corrupt_archives


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Add a reject ``reason`` to invalid lines; replace valid ratings' raw text with typed columns."""
    is_rating = substring_index("member_name", "/", -1) == RATINGS_MEMBER
    reason = when(is_rating, rating_reject_reason()).otherwise(movie_reject_reason())
    validated = lines.withColumns(
        {"is_rating": is_rating, "reason": reason, **rating_columns()}
    )
    keep_raw = expr("NOT is_rating OR reason IS NOT NULL")
    return validated.withColumns(
        {name: when(keep_raw, col(name)) for name in ("raw_line", "line")}
    )
