"""Streaming jobs for rating activity: running means, trending movies, sessions and late data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    desc,
    explode,
    floor,
    try_divide,
    unix_date,
    unix_seconds,
    when,
    year,
)

from halfstar.functions.dates import utc_date
from halfstar.operators.frames import piece_count
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import top_k
from halfstar.operators.totals import pooled_mean, aggregate_totals
from halfstar.session import run_concurrently
from halfstar.sources.datasets import SCHEMAS
from halfstar.storage.scratch import resolve_output_folder, temporarily_stored
from halfstar.streaming.runner import (
    AVAILABLE_NOW,
    Intake,
    read_message_stream,
    run_stream,
)
from halfstar.streaming.sinks import AppendTable, ChangeLog, KeyedTable
from halfstar.streaming.state import (
    RATING_COUNTS_SCHEMA,
    SESSIONS_SCHEMA,
    sessionize_ratings,
    track_rating_changes,
    compute_updated_counts,
)

WINDOW_DAYS = 7
TOP_K = 10
# Bounds on rows per partition when aggregating daily counts into weekly windows.
MIN_PIECE_ROWS, MAX_PIECE_ROWS = 20_000, 150_000
SESSION_GAP_SECONDS = 1800
ALLOWED_LATENESS_SECONDS = 3600


def stream_current_movie_means(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each movie's mean rating, using only each user's latest rating of it.

    The state holds the current rating per user and movie, and the totals per movie. Totals are
    updated incrementally with the delta between new and previous ratings, never recomputed.
    """
    folder = resolve_output_folder(spark, out_dir)
    means_schema = (
        "movie_id BIGINT, n_users BIGINT, n_replaced BIGINT, mean_rating DOUBLE"
    )
    means = ChangeLog(spark, f"{folder}/live_movie_means", means_schema, ["movie_id"])
    rating_counts = ChangeLog(
        spark,
        f"{folder}/counted_ratings",
        RATING_COUNTS_SCHEMA,
        ["user_id", "movie_id"],
    )

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        if not changes.isEmpty():
            totals = rating_counts.upsert(
                compute_updated_counts(changes), batch_id
            ).filter("user_id IS NULL")
            metric_exprs = "n - n_users AS n_replaced", "stars / n_users AS mean_rating"
            means.upsert(
                totals.selectExpr("movie_id", "n_users", *metric_exprs), batch_id
            )

    stream = track_rating_changes(
        read_message_stream(spark, data_dir, intake), rating_counts.stream()
    )
    run_stream(
        stream,
        process_batch,
        f"{folder}/checkpoints/live_movie_means",
        intake,
        feeds_itself=True,
    )
    return means.read()


def stream_trending_movies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the ten most-rated movies in each seven-day sliding window.

    State is keyed by day and movie, which takes a seventh of the space of per-window state. Each
    micro-batch re-ranks every window that contains one of its days, however old the window is.
    """
    folder = resolve_output_folder(spark, out_dir)
    daily_counts = KeyedTable(
        spark,
        f"{folder}/daily_movie_counts",
        "day DATE, movie_id BIGINT, n BIGINT, stars DOUBLE",
        ["day", "movie_id"],
        bucket_by=_week_number("day"),
    )
    trending = KeyedTable(
        spark,
        f"{folder}/trending_movies",
        "window_start DATE, place INT, movie_id BIGINT, n_ratings BIGINT, mean_rating DOUBLE",
        ["window_start"],
        bucket_by=_week_number("window_start"),
    )
    window_starts = array(*[date_sub("day", offset) for offset in range(WINDOW_DAYS)])
    window_start = explode(window_starts).alias("window_start")
    window_days = array(
        *[date_add("window_start", offset) for offset in range(WINDOW_DAYS)]
    )

    def rank_top_movies(affected_windows: DataFrame, batch_id: int) -> DataFrame:
        required_days = affected_windows.select(explode(window_days).alias("day"))
        counts = daily_counts.read(before=batch_id + 1, having=required_days)
        # A movie has one row per day, so partitioning by movie avoids skew and keeps each of its
        # windows within a single partition.
        num_partitions = piece_count(
            spark, counts.count(), MIN_PIECE_ROWS, MAX_PIECE_ROWS
        )
        weekly_stats = (
            counts.repartition(num_partitions, "movie_id")
            .select("*", window_start)
            .groupBy("window_start", "movie_id")
            .agg(F.sum("n").alias("n_ratings"), pooled_mean().alias("mean_rating"))
        )
        weekly_stats = lookup(
            weekly_stats, affected_windows, ["window_start"], "left_semi", few_keys=True
        )
        return top_k(
            weekly_stats, ["window_start"], [desc("n_ratings"), "movie_id"], TOP_K
        )

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        windows = (
            daily_counts.upsert(changes, batch_id)
            .select("day")
            .distinct()
            .select(window_start)
        )
        # Materialize the windows so that Spark knows they are small enough to broadcast.
        with temporarily_stored(spark, windows.distinct()) as affected_windows:
            trending.upsert(rank_top_movies(affected_windows, batch_id), batch_id)

    day = utc_date(col("rated_at")).alias("day")
    daily_stream = aggregate_totals(
        _read_timestamped_messages(spark, data_dir, intake), day, "movie_id"
    )
    run_stream(
        daily_stream, process_batch, f"{folder}/checkpoints/trending_movies", intake
    )
    return trending.read()


def stream_rating_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each user's sessions: sequences of ratings with no gap longer than 30 minutes.

    A late message can merge sessions of any age. They are looked up in the state by the message's
    event time, so the user's other ratings are never rescanned.
    """
    folder = resolve_output_folder(spark, out_dir)
    keys = ["user_id", "first_rated_at"]
    sessions = ChangeLog(spark, f"{folder}/rating_sessions", SESSIONS_SCHEMA, keys)
    changes = sessionize_ratings(
        _read_timestamped_messages(spark, data_dir, intake), SESSION_GAP_SECONDS
    )
    run_stream(
        changes, sessions.upsert, f"{folder}/checkpoints/rating_sessions", intake
    )
    return sessions.read().dropna(subset="n_ratings")


def stream_late_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily on-time and late totals, and append late messages to a separate table.

    The cutoff for each day is 01:00 UTC on the next day. Lateness is based on a message's
    ``received_at`` rather than a watermark, so the result does not depend on delivery order.
    """
    folder = resolve_output_folder(spark, out_dir)
    late_messages = AppendTable(
        spark, f"{folder}/late_messages", SCHEMAS["rating_feed"]
    )
    daily_totals = KeyedTable(
        spark,
        f"{folder}/daily_totals",
        "rating_day DATE, n_on_time BIGINT, n_late BIGINT, on_time_stars DOUBLE, stars DOUBLE, "
        "on_time_mean DOUBLE, final_mean DOUBLE",
        ["rating_day"],
        derived={
            "on_time_mean": try_divide("on_time_stars", "n_on_time"),
            "final_mean": col("stars") / (col("n_on_time") + col("n_late")),
        },
        bucket_by=year("rating_day"),
    )
    rating_day = utc_date(col("rated_at"))
    is_late = (
        utc_date(unix_seconds("received_at") - ALLOWED_LATENESS_SECONDS) > rating_day
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        increments = batch.select(
            rating_day.alias("rating_day"),
            when(is_late, 0).otherwise(1).alias("n_on_time"),
            when(is_late, 1).otherwise(0).alias("n_late"),
            when(is_late, 0.0).otherwise(col("rating")).alias("on_time_stars"),
            col("rating").alias("stars"),
        )
        run_concurrently(
            spark,
            lambda: late_messages.append(batch.filter(is_late), batch_id),
            lambda: daily_totals.add(increments, batch_id),
        )

    messages = _read_timestamped_messages(spark, data_dir, intake)
    run_stream(messages, process_batch, f"{folder}/checkpoints/daily_totals", intake)
    return daily_totals.read().drop("on_time_stars", "stars")


def _week_number(date_col: str) -> Column:
    return floor(unix_date(date_col) / WINDOW_DAYS)


def _read_timestamped_messages(
    spark: SparkSession, data_dir: str, intake: Intake
) -> DataFrame:
    return read_message_stream(spark, data_dir, intake).dropna(subset=["rated_at"])
