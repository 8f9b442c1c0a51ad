"""Categorical factors of the additive model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from halfstar.operators.joins import LookupTable


@dataclass(frozen=True)
class Factor:
    """A categorical column with one effect per distinct value.

    An ID column is never null, and its cardinality grows with the data. In any other column, null
    is treated as a separate category.
    """

    name: str
    column: str
    is_id: bool = False

    def side(self, table: DataFrame) -> LookupTable:
        """Wrap ``table`` as a lookup table with this factor's column as the join key."""
        keys = [self.column]
        return (
            LookupTable(table, keys)
            if self.is_id
            else LookupTable(table, keys, nullable=keys, few_keys=True)
        )


MOVIE = Factor("movie", "movie_id", is_id=True)
USER = Factor("user", "user_id", is_id=True)
RELEASE_YEAR = Factor("release_year", "release_year")
GENRES = Factor("genres", "genres")
RATING_YEAR = Factor("rating_year", "rating_year")

COARSE_FACTORS = (RELEASE_YEAR, GENRES, RATING_YEAR)
STANDARD_FACTORS = (MOVIE, USER, *COARSE_FACTORS)
