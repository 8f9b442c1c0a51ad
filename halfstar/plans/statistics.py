"""Exact statistics of the rating history per movie, user, genre and year."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    stddev_samp,
    struct,
    when,
)

from halfstar.functions.dates import utc_year
from halfstar.functions.integers import ceil_div, floor_div
from halfstar.functions.text import genre_names
from halfstar.operators.audiences import aggregate_audience_totals
from halfstar.operators.frames import union_all
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import add_running_total
from halfstar.operators.quantiles import with_median
from halfstar.operators.totals import pooled_mean, roll_up_totals, aggregate_totals
from halfstar.session import map_concurrently
from halfstar.sources.datasets import read_dataset
from halfstar.sources.ratings import load_history, with_features
from halfstar.storage.scratch import materialize, materialize_with_metrics

YEAR_COLUMNS = ("release_year", "rating_year")
GRAINS = {
    "both": YEAR_COLUMNS,
    "release_year": YEAR_COLUMNS[:1],
    "rating_year": YEAR_COLUMNS[1:],
    "total": (),
}


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rated movie's rating and user counts, mean, stddev and popularity rank."""
    stats = (
        load_history(spark, data_dir)
        .groupBy("movie_id")
        .agg(
            count("*").alias("n_ratings"),
            count_distinct("user_id").alias("n_users"),
            avg("rating").alias("mean_rating"),
            stddev_samp("rating").alias("sd_rating"),
        )
    )
    stats = materialize(stats)
    # Movies with the same rating count share a rank, so only the distinct counts are sorted.
    count_histogram = stats.groupBy("n_ratings").agg(count("*").alias("tied"))
    count_histogram, _ = add_running_total(
        count_histogram, [desc("n_ratings")], col("tied"), "through"
    )
    ranks = materialize(
        count_histogram.selectExpr("n_ratings", "through - tied + 1 AS place")
    )

    titles = read_dataset(spark, data_dir, "movies").select("movie_id", "title")
    ranked = lookup(stats, ranks, ["n_ratings"]).join(titles, "movie_id", "left")
    return ranked.select(
        "movie_id", "title", "n_ratings", "n_users", "mean_rating", "sd_rating", "place"
    )


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating and movie counts, mean, exact median and active period."""
    ratings = load_history(spark, data_dir)
    rating_histogram = ratings.groupBy("user_id", "rating").agg(
        count("*").alias("n"),
        F.min("rated_at").alias("first"),
        F.max("rated_at").alias("last"),
    )
    stats = (
        with_median(rating_histogram, ["user_id"], "rating", "n", "median")
        .groupBy("user_id")
        .agg(
            F.sum("n").alias("n_ratings"),
            (F.sum(col("rating") * col("n")) / F.sum("n")).alias("mean_rating"),
            F.max("median").alias("median_rating"),
            F.min("first").alias("first_rated_at"),
            F.max("last").alias("last_rated_at"),
        )
    )
    movie_counts = ratings.groupBy("user_id").agg(
        count_distinct("movie_id").alias("n_movies")
    )
    return stats.join(movie_counts, "user_id").select(
        "user_id",
        "n_ratings",
        "n_movies",
        "mean_rating",
        "median_rating",
        "first_rated_at",
        "last_rated_at",
    )


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating, movie and user counts, mean and share of ratings per full genre string."""
    ratings = load_history(spark, data_dir)
    movie_genres = read_dataset(spark, data_dir, "movies").select("movie_id", "genres")
    movie_totals = aggregate_totals(ratings, "movie_id").join(
        movie_genres, "movie_id", "left"
    )
    with_genres = partial(lookup, table=movie_genres, keys=["movie_id"])
    user_counts = aggregate_audience_totals(
        ratings, with_genres, struct("genres")
    ).select("genres", "n_users")
    stats = (
        union_all([movie_totals, user_counts])
        .groupBy("genres")
        .agg(
            F.sum("n").alias("n_ratings"),
            count("movie_id").alias("n_movies"),
            F.sum("n_users").alias("n_users"),
            pooled_mean().alias("mean_rating"),
        )
    )
    stats, metrics = materialize_with_metrics(stats, ratings=F.sum("n_ratings"))
    return stats.withColumn("share", col("n_ratings") / (metrics["ratings"] or 1))


def year_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube ratings by release and rating year; ``grain`` separates subtotals from null years."""

    def build_grouping_key(grain_id: int, grouping_columns: tuple[str, ...]) -> Column:
        year_columns = [
            when(lit(name in grouping_columns), col(name)).alias(name)
            for name in YEAR_COLUMNS
        ]
        return struct(lit(grain_id).alias("grain"), *year_columns)

    cube = aggregate_audience_totals(
        load_history(spark, data_dir),
        partial(with_features, movies=read_dataset(spark, data_dir, "movies")),
        *[build_grouping_key(*grain) for grain in enumerate(GRAINS.values())],
    )
    return cube.select(
        get(lit(list(GRAINS)), "grain").alias("grain"),
        *YEAR_COLUMNS,
        col("n").alias("n_ratings"),
        "n_users",
        (col("stars") / col("n")).alias("mean_rating"),
    )


def popularity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the long tail as the cumulative share of ratings by movie and user percentile."""
    ratings = load_history(spark, data_dir)
    buckets_by_side = map_concurrently(
        spark, partial(_compute_top_percent_shares, ratings), ["movie", "user"]
    )
    buckets = union_all(buckets_by_side.values())
    side_window = Window.partitionBy("side")
    cumulative_share = F.sum("n_ratings").over(
        side_window.orderBy("top_percent")
    ) / F.sum("n_ratings").over(side_window)
    return buckets.withColumn("cumulative_share", cumulative_share)


def single_genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's yearly mean, share of ratings and year-over-year change in share."""
    dated_ratings = load_history(spark, data_dir).dropna(subset=["rated_at"])
    movie_totals = aggregate_totals(
        dated_ratings, "movie_id", utc_year(col("rated_at")).alias("rating_year")
    )
    movie_genres = read_dataset(spark, data_dir, "movies").select("movie_id", "genres")
    genre_string_totals = roll_up_totals(
        movie_totals.join(movie_genres, "movie_id", "left"), "genres", "rating_year"
    )

    # Append a null genre to every genre list so that the null group holds the yearly total.
    genre_array = array_append(
        coalesce(genre_names("genres"), array()), lit(None).cast("string")
    )
    genre_totals = roll_up_totals(
        genre_string_totals.withColumn("genre", explode(genre_array)),
        "genre",
        "rating_year",
    )
    share = col("n") / F.max("n").over(Window.partitionBy("rating_year"))
    previous_year_window = (
        Window.partitionBy("genre").orderBy("rating_year").rangeBetween(-1, -1)
    )
    return (
        genre_totals.withColumn("share_of_year", share)
        .dropna(subset=["genre"])
        .select(
            "genre",
            "rating_year",
            col("n").alias("n_ratings"),
            (col("stars") / col("n")).alias("mean_rating"),
            "share_of_year",
            (
                col("share_of_year") - F.max("share_of_year").over(previous_year_window)
            ).alias("share_change"),
        )
    )


def _compute_top_percent_shares(ratings: DataFrame, side: str) -> DataFrame:
    """Count ids and ratings per popularity percentile, splitting ties at bucket boundaries."""
    rating_counts = ratings.groupBy(f"{side}_id").agg(count("*").alias("size"))
    count_histogram = materialize(
        rating_counts.groupBy("size").agg(count("*").alias("tied"))
    )
    count_histogram, n_ids = add_running_total(
        count_histogram, [desc("size")], col("tied"), "last"
    )
    first_position = col("last") - col("tied") + 1
    last_position = col("last")
    bucket = col("top_percent")

    def get_bucket(position: Column) -> Column:
        return ceil_div(position * 100, max(n_ids, 1)).cast("int")

    def get_bucket_end(top_percent: Column) -> Column:
        return floor_div(top_percent.cast("long") * n_ids, 100)

    n_ids_in_bucket = least(last_position, get_bucket_end(bucket)) - greatest(
        first_position - 1, get_bucket_end(bucket - 1)
    )
    spanned_buckets = sequence(get_bucket(first_position), get_bucket(last_position))
    exploded = count_histogram.withColumn("top_percent", explode(spanned_buckets))
    return (
        exploded.filter(n_ids_in_bucket > 0)
        .groupBy(lit(side).alias("side"), "top_percent")
        .agg(
            F.sum(n_ids_in_bucket).alias("n_ids"),
            F.sum(n_ids_in_bucket * col("size")).alias("n_ratings"),
        )
    )
