"""Column expressions for parsing titles, genre strings and delimited lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    get,
    lit,
    lower,
    replace,
    split,
    substring,
    transform,
    trim,
    url_decode,
    when,
)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check that all of ``text`` matches. Unlike ``$``, this rejects a trailing line separator."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_fixed(text: Column | str, separator: str, num_fields: int) -> list[Column]:
    """Split into exactly ``num_fields`` fields, padding with empty strings.

    Any extra separators remain in the last field.
    """
    fields = split(text, separator, num_fields)
    return [coalesce(get(fields, index), lit("")) for index in range(num_fields)]


def release_year(title: Column | str) -> Column:
    """Extract the year from a title such as ``Name (1987)``.

    Returns null unless the four characters before the last one are all ASCII digits.
    """
    digits = substring(title, -5, 4)
    return when(is_full_match(digits, "[0-9]{4}"), digits.try_cast("int"))


def genre_names(genres: Column | str) -> Column:
    """Split a pipe-delimited string into distinct, trimmed, lowercase genre names."""
    names = transform(split(genres, r"\|"), lambda name: lower(trim(name)))
    return array_distinct(array_remove(names, ""))


def percent_decode(name: Column | str) -> Column:
    """Percent-decode a URI component. Unlike form decoding, ``+`` is not converted to a space."""
    return url_decode(replace(name, lit("+"), lit("%2B")))
