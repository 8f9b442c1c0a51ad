"""Read the rating feed as a stream and run checkpointed, resumable streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from halfstar.sources.datasets import SCHEMAS, dataset_path
from halfstar.sources.ratings import filter_valid_ratings
from halfstar.storage.scratch import temporarily_stored

# Duplicates can arrive arbitrarily late, so there is no watermark and every message ID stays in
# state. RocksDB keeps that state off-heap. Explicit session settings override these defaults.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# By default Spark would skip a new file whose modification time is more than a week old.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

BatchHandler = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class Intake:
    """Trigger and source options for a streaming query.

    With a trigger ``interval`` such as '1 minute', the query runs until stopped; without one, it
    ends after processing all available data. ``inbox`` is the landing directory for feed files and
    defaults to the ``rating_feed`` table in the data directory.
    """

    interval: str | None = None
    files_per_batch: int = 10_000
    inbox: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader limited to ``files_per_batch`` files per trigger."""
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, **UNLIMITED_FILE_AGE_OPTIONS
        )


AVAILABLE_NOW = Intake()


def read_raw_feed_stream(
    spark: SparkSession, data_dir: str, intake: Intake
) -> DataFrame:
    """Read the feed's Parquet files as a stream, including duplicate and invalid rows."""
    # A file source path must be a directory or a glob, and the feed may be a single file.
    pattern = intake.inbox or dataset_path(data_dir, "{rating_feed}")
    return intake.reader(spark).schema(SCHEMAS["rating_feed"]).parquet(pattern)


def read_message_stream(
    spark: SparkSession, data_dir: str, intake: Intake
) -> DataFrame:
    """Stream valid messages, deduplicated by ``message_id`` regardless of how late they arrive."""
    return filter_valid_ratings(
        read_raw_feed_stream(spark, data_dir, intake)
    ).dropDuplicates(["message_id"])


def run_stream(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    intake: Intake,
    feeds_itself: bool = False,
) -> None:
    """Pass each micro-batch's new or updated rows to ``handler``, resuming from ``checkpoint_dir``.

    Each batch is materialized first. This commits state exactly once no matter how often the
    handler reads the batch, and lets the handler's joins use actual size statistics and adaptive
    query execution, which Spark does not do inside a stateful stream.

    Set ``feeds_itself`` if the stream reads files that ``handler`` writes. It is then caught up
    only when no new files are found, rather than after processing the files present at startup.
    """

    def materialize_and_handle(batch_df: DataFrame, batch_id: int) -> None:
        with temporarily_stored(stream.sparkSession, batch_df) as materialized_df:
            handler(materialized_df, batch_id)

    use_available_now = not (intake.interval or feeds_itself)
    trigger_interval = intake.interval or "0 seconds"
    trigger = (
        {"availableNow": True}
        if use_available_now
        else {"processingTime": trigger_interval}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(materialize_and_handle)
        .trigger(**trigger)
    )
    with _apply_default_conf(stream.sparkSession, STATE_STORE_DEFAULTS):
        query = writer.option("checkpointLocation", checkpoint_dir).start()
    try:
        if intake.interval or use_available_now:
            query.awaitTermination()
        else:
            query.processAllAvailable()
    finally:
        query.stop()


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set. A query copies them on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
