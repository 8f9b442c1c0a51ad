"""Content-based model that predicts a movie's rating from its genres and release year."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    concat_ws,
    floor,
    greatest,
    least,
    lit,
    stddev_pop,
    when,
)

from halfstar.functions.ratings import RATING_MIDPOINT, clip_to_scale
from halfstar.functions.text import genre_names

# Keep every genre and decade in the vocabulary; by default Spark ML keeps only the most frequent.
MAX_VOCAB_SIZE = 2**31 - 1
# Years outside this range are data entry errors; clip them so they do not distort the trend.
FIRST_YEAR, LAST_YEAR = 1890, 2050
# Rating count at which a movie gets half the maximum sample weight.
HALF_WEIGHT_RATING_COUNT = 5
# Ridge penalty in units of movies: a term that occurs in this many is shrunk by about half.
RIDGE_PENALTY = 5.0


def with_expected_rating(movies: DataFrame) -> DataFrame:
    """Add ``expected_rating`` to movies with ``genres, release_year, n_ratings, mean_rating``.

    Fits a ridge regression of each rated movie's mean rating on its individual genres, its decade
    and a linear year trend. Training on one row per movie instead of per rating prevents a
    blockbuster from dominating its genre's coefficient.
    """
    year = col("release_year")
    # Genre names never contain a pipe, so the prefix keeps decade terms from colliding with them.
    decade = concat_ws("", lit("|"), floor(year / 10))
    trend = (least(greatest(year, lit(FIRST_YEAR)), lit(LAST_YEAR)) - 2000) / 10
    features_df = movies.withColumns(
        {
            "terms": array_append(coalesce(genre_names("genres"), array()), decade),
            "trend": when(year.isNotNull(), trend).otherwise(0.0),
            "trust": col("n_ratings") / (col("n_ratings") + HALF_WEIGHT_RATING_COUNT),
        }
    )
    train_df = features_df.filter("n_ratings > 0")
    total_weight, label_mean, label_stddev = train_df.agg(
        F.sum("trust"), avg("mean_rating"), stddev_pop("mean_rating")
    ).first()
    if not total_weight or label_stddev < 1e-6:
        return movies.withColumn("expected_rating", lit(label_mean or RATING_MIDPOINT))

    # Spark divides the loss by the total weight, and the penalty by the label's standard deviation.
    reg_param = RIDGE_PENALTY * label_stddev / total_weight
    stages = [
        CountVectorizer(
            inputCol="terms", outputCol="present", vocabSize=MAX_VOCAB_SIZE
        ),
        VectorAssembler(inputCols=["present", "trend"], outputCol="features"),
        LinearRegression(
            labelCol="mean_rating",
            weightCol="trust",
            regParam=reg_param,
            standardization=False,
            solver="l-bfgs",
        ),
    ]
    predictions = Pipeline(stages=stages).fit(train_df).transform(features_df)
    return predictions.select(
        *movies.columns, clip_to_scale(col("prediction")).alias("expected_rating")
    )
