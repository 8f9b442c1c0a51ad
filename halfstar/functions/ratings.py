"""The star scale and what makes a rating usable."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

MIN_RATING = 0.5
MAX_RATING = 5.0
LIKED_RATING_THRESHOLD = 4.0
# The only guess there is when nothing has been rated.
RATING_MIDPOINT = (MIN_RATING + MAX_RATING) / 2


def is_in_rating_range(rating: Column) -> Column:
    """Whether a rating lies on the star scale. NaN sorts above every number, so it does not."""
    return rating.between(MIN_RATING, MAX_RATING)


def clip_to_scale(prediction: Column) -> Column:
    """The nearest value on the star scale; null stays null."""
    return (
        when(prediction < MIN_RATING, MIN_RATING)
        .when(prediction > MAX_RATING, MAX_RATING)
        .otherwise(prediction)
    )


def is_valid_rating() -> Column:
    """Both ids are present and the rating is on the scale. Never null, so it can be negated."""
    user = col("user_id")
    movie = col("movie_id")
    rating = col("rating")
    return (
        user.isNotNull()
        & movie.isNotNull()
        & rating.isNotNull()
        & is_in_rating_range(rating)
    )


def invalid_reason() -> Column:
    """The first thing wrong with a rating row, or null if it is valid."""
    return (
        when(col("user_id").isNull(), "null_user")
        .when(col("movie_id").isNull(), "null_movie")
        .when(col("rating").isNull(), "null_rating")
        .when(~is_in_rating_range(col("rating")), "off_scale")
    )
