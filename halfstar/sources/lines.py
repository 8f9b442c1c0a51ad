"""Read and parse headerless, ``::``-delimited text files of ratings and movies.

The format has no quoting, so files are read as plain text: a CSV reader would merge fields when
a title starts with a quote. The parsers accept any DataFrame with a ``raw_line`` column and
preserve its other columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    replace,
    size,
    split,
    trim,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from halfstar.functions.ratings import is_in_rating_range
from halfstar.functions.text import is_full_match, percent_decode, split_fixed
from halfstar.storage import files

# Patterns for the two line formats. Spaces around a rating field or a movie ID are ignored.
MOVIE_SEPARATOR = "::"
RATING_SEPARATOR = r"::|\t"
ID_PATTERN = "[0-9]{1,18}"
RATING_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
EPOCH_SECONDS_PATTERN = "[0-9]{0,11}"


def has_part_files(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` uses the partitioned layout described in :func:`read_lines`."""
    return bool(files.glob_paths(spark, f"{folder}/file_name=*"))


def read_lines(
    reader: DataFrameReader | DataStreamReader, folder: str, in_parts: bool = False
) -> DataFrame:
    """Read the UTF-8 files in ``folder`` as ``file_name, raw_line``, in batch or streaming mode.

    With ``in_parts``, each source file is a ``file_name=NAME`` partition directory of part files.
    """
    if in_parts:
        lines = reader.schema("raw_line STRING, file_name STRING").text(folder)
        return lines.select(
            coalesce("file_name", lit("")).alias("file_name"), "raw_line"
        )
    file_name = percent_decode("_metadata.file_name")
    return (
        reader.schema("raw_line STRING")
        .text(folder)
        .select(file_name.alias("file_name"), "raw_line")
    )


def parse_valid_ratings(lines: DataFrame) -> DataFrame:
    """Parse valid ``user::movie::rating::epoch seconds`` lines into typed columns."""
    return (
        lines.filter(_is_rating_line()).withColumns(rating_columns()).drop("raw_line")
    )


def get_rejected_ratings(lines: DataFrame) -> DataFrame:
    """Return invalid rating lines unchanged, with the first failed check as ``reason``."""
    return lines.filter(~_is_rating_line()).withColumn("reason", rating_reject_reason())


def parse_valid_movies(lines: DataFrame) -> DataFrame:
    """``movie::title::genres`` lines with a usable id; missing fields are empty strings."""
    return lines.filter(_is_movie_line()).withColumns(movie_columns()).drop("raw_line")


def get_rejected_movies(lines: DataFrame) -> DataFrame:
    """Return invalid movie lines unchanged, with a rejection ``reason``."""
    return lines.filter(~_is_movie_line()).withColumn("reason", movie_reject_reason())


def rating_columns() -> dict[str, Column]:
    """Return the typed column expressions for a valid rating line."""
    user_id, movie_id, rating, rated_at = _rating_fields()
    return {
        "user_id": user_id.try_cast("long"),
        "movie_id": movie_id.try_cast("long"),
        "rating": rating.try_cast("double"),
        "rated_at": nullif(rated_at, lit("")).try_cast("long"),
    }


def rating_reject_reason() -> Column:
    """Return the first validation check that a rating line fails, or null if it is valid."""
    user_id, movie_id, rating, _ = _rating_fields()
    return (
        when(_is_rating_line(), None)
        .when(trim("raw_line") == "", "blank")
        .when(size(split(_normalize_separators(), "\t", 5)) != 4, "field_count")
        .when(~is_full_match(user_id, ID_PATTERN), "user_id")
        .when(~is_full_match(movie_id, ID_PATTERN), "movie_id")
        .when(~is_full_match(rating, RATING_PATTERN), "rating_format")
        .when(~is_in_rating_range(rating.try_cast("double")), "rating_range")
        .otherwise("rated_at")
    )


def movie_columns() -> dict[str, Column]:
    """Return the typed column expressions for a valid movie line."""
    movie_id, title, genres = split_fixed("raw_line", MOVIE_SEPARATOR, 3)
    return {
        "movie_id": trim(movie_id).try_cast("long"),
        "title": title,
        "genres": genres,
    }


def movie_reject_reason() -> Column:
    """Return the rejection reason for a movie line, or null if it is valid."""
    is_blank = trim("raw_line") == ""
    return when(_is_movie_line(), None).when(is_blank, "blank").otherwise("movie_id")


def _rating_fields() -> list[Column]:
    return [trim(field) for field in split_fixed(_normalize_separators(), "\t", 4)]


def _normalize_separators() -> Column:
    # Splitting on anything but a single literal character recompiles the regex for every row.
    return replace("raw_line", lit("::"), lit("\t"))


def _is_rating_line() -> Column:
    # A single regex match on the whole line is several times cheaper than per-field validation.
    line_pattern = f"(?:{RATING_SEPARATOR})".join(
        f" *+{field} *+"
        for field in (
            ID_PATTERN,
            ID_PATTERN,
            f"({RATING_PATTERN})",
            EPOCH_SECONDS_PATTERN,
        )
    )
    rating = regexp_extract("raw_line", rf"\A{line_pattern}\z", 1).try_cast("double")
    return coalesce(is_in_rating_range(rating), lit(False))


def _is_movie_line() -> Column:
    return col("raw_line").rlike(rf"\A *+{ID_PATTERN} *+(?:{MOVIE_SEPARATOR}|\z)")
