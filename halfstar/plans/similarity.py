"""Movie similarity, item-based rating predictions and approximate user similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit

from halfstar.functions.metrics import desc_rounded
from halfstar.operators.correlation import compute_movie_correlations
from halfstar.operators.joins import FactTable, LookupTable, lookup
from halfstar.operators.merge import get_latest_records
from halfstar.operators.ordering import top_k
from halfstar.operators.set_similarity import find_similar_sets
from halfstar.operators.totals import pooled_mean, aggregate_totals
from halfstar.session import run_concurrently
from halfstar.sources.ratings import USER_MOVIE_KEY, load_history, load_messages
from halfstar.storage.scratch import materialize, materialize_with_metrics, tidies_up

MAX_NEIGHBORS = 20
MIN_COMMON_USERS = 10
MIN_SIMILARITY = 1e-9
MIN_MOVIES_PER_USER = 20
MIN_JACCARD = 0.5


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate to the latest rating per user and movie, breaking ties by highest rating."""
    return materialize(
        get_latest_records(ratings, USER_MOVIE_KEY, ["rated_at", "rating"]).select(
            *USER_MOVIE_KEY, "rating"
        )
    )


def movie_partners(latest_ratings: DataFrame) -> DataFrame:
    """Return each movie's top positively correlated neighbors, ranked by similarity."""
    correlations = compute_movie_correlations(latest_ratings, MIN_COMMON_USERS)
    symmetric_pairs = correlations.filter(
        col("similarity") > MIN_SIMILARITY
    ).selectExpr(
        "stack(2, movie_a, movie_b, movie_b, movie_a) AS (movie_id, similar_id)",
        "n_common",
        "similarity",
    )
    neighbors = top_k(
        symmetric_pairs,
        ["movie_id"],
        [desc_rounded("similarity"), "similar_id"],
        MAX_NEIGHBORS,
    )
    return neighbors.select("movie_id", "place", "similar_id", "n_common", "similarity")


@tidies_up
def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 most similar movies for each movie by exact rating correlation."""
    return movie_partners(current_ratings(load_history(spark, data_dir)))


@tidies_up
def neighbor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict new ratings from the same user's mean-centered ratings of similar movies."""
    latest_ratings = current_ratings(load_history(spark, data_dir))
    neighbors, messages, (movie_totals, metrics) = run_concurrently(
        spark,
        lambda: materialize(
            movie_partners(latest_ratings).select(
                "movie_id", "similar_id", "similarity"
            )
        ),
        lambda: load_messages(spark, data_dir),
        lambda: materialize_with_metrics(
            aggregate_totals(latest_ratings, "movie_id"), mean=pooled_mean()
        ),
    )
    movie_means = movie_totals.selectExpr("movie_id", "stars / n AS movie_mean")

    # Joining messages to their movie's top neighbors bounds the fan-out, however active the user.
    # Few of those neighbors have been rated by the user, so only their ids go through the join.
    neighbor_ids = neighbors.select("movie_id", "similar_id")
    candidates = lookup(
        messages.select(*USER_MOVIE_KEY).distinct(), neighbor_ids, ["movie_id"], "inner"
    )
    matched = candidates.join(
        latest_ratings.withColumnRenamed("movie_id", "similar_id"),
        ["user_id", "similar_id"],
    )
    neighbors = lookup(
        neighbors, movie_means.toDF("similar_id", "similar_mean"), ["similar_id"]
    )
    neighbor_ratings = lookup(
        materialize(matched), materialize(neighbors), neighbor_ids.columns, "inner"
    )
    adjustments = neighbor_ratings.groupBy(*USER_MOVIE_KEY).agg(
        count("*").cast("int").alias("n_neighbors"),
        expr("sum(similarity * (rating - similar_mean)) / sum(similarity) AS shift"),
    )

    enriched = FactTable(messages).join(
        LookupTable(movie_means, ["movie_id"]),
        LookupTable(materialize(adjustments), USER_MOVIE_KEY),
    )
    prediction = coalesce("movie_mean", lit(metrics["mean"])) + col("shift")
    return enriched.fillna(0, ["n_neighbors", "shift"]).select(
        "message_id", "rating", "n_neighbors", prediction.alias("prediction")
    )


@tidies_up
def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active users with Jaccard-similar sets of rated movies, without comparing all pairs."""
    user_movies = materialize(
        load_history(spark, data_dir).select(*USER_MOVIE_KEY).distinct()
    )
    return find_similar_sets(user_movies, MIN_JACCARD, MIN_MOVIES_PER_USER)
