"""Streaming ingestion jobs that validate incoming records and append them to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from halfstar.operators.frames import union_all
from halfstar.session import run_concurrently
from halfstar.sources.datasets import SCHEMAS, read_dataset
from halfstar.sources.lines import parse_valid_ratings, read_lines, get_rejected_ratings
from halfstar.sources.ratings import (
    filter_invalid_ratings,
    filter_valid_ratings,
    with_features,
)
from halfstar.storage.scratch import resolve_output_folder
from halfstar.streaming.runner import (
    AVAILABLE_NOW,
    Intake,
    read_raw_feed_stream,
    run_stream,
)
from halfstar.streaming.sinks import AppendTable

PREPARED_FEED_SCHEMA = (
    "message_id BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, "
    "genres STRING, release_year INT, rating_year INT"
)


def stream_ingest_rating_files(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    in_parts: bool = False,
    intake: Intake = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each rating text file in ``folder`` exactly once and return per-file statistics."""
    out_dir = resolve_output_folder(spark, out_dir)
    ratings = AppendTable(
        spark, f"{out_dir}/loaded_ratings", f"file_name STRING, {SCHEMAS['ratings']}"
    )
    rejects = AppendTable(
        spark,
        f"{out_dir}/quarantine/loaded_lines",
        "file_name STRING, raw_line STRING, reason STRING",
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: ratings.append(parse_valid_ratings(lines), batch_id),
            lambda: rejects.append(get_rejected_ratings(lines), batch_id),
        )

    run_stream(
        read_lines(intake.reader(spark), folder, in_parts),
        process_batch,
        f"{out_dir}/checkpoints/loaded_ratings",
        intake,
    )
    return (
        union_all([ratings.read(), rejects.read()])
        .groupBy("file_name")
        .agg(
            count("rating").alias("n_accepted"),
            count("reason").alias("n_rejected"),
            coalesce(F.sum("rating"), lit(0.0)).alias("rating_sum"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )


def stream_prepare_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    intake: Intake = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate the feed, append valid messages with their features, and quarantine the rest.

    The movie catalog is reloaded for every micro-batch, so corrections apply to later messages.
    """
    folder = resolve_output_folder(spark, out_dir)
    prepared = AppendTable(spark, f"{folder}/prepared_feed", PREPARED_FEED_SCHEMA)
    rejects = AppendTable(
        spark,
        f"{folder}/quarantine/messages",
        f"{SCHEMAS['rating_feed']}, reason STRING",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        movies = read_dataset(batch.sparkSession, data_dir, "movies")
        run_concurrently(
            spark,
            lambda: prepared.append(
                with_features(filter_valid_ratings(batch), movies), batch_id
            ),
            lambda: rejects.append(filter_invalid_ratings(batch), batch_id),
        )

    deduplicated = read_raw_feed_stream(spark, data_dir, intake).dropDuplicates(
        ["message_id"]
    )
    run_stream(
        deduplicated, process_batch, f"{folder}/checkpoints/prepared_feed", intake
    )
    return prepared.read()
