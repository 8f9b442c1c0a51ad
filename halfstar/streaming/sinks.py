"""Idempotent table sinks that give micro-batches exactly-once write semantics.

Each batch writes its own table, named after the batch ID. After a restart, Spark replays the
uncommitted batch with the same ID, and the new output overwrites that of the previous attempt.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, lit, pmod, rank, xxhash64
from pyspark.sql.types import StructType

from halfstar.operators.frames import create_small_df, union_all
from halfstar.operators.joins import lookup
from halfstar.operators.merge import get_latest_records
from halfstar.session import get_shuffle_partitions
from halfstar.storage import files
from halfstar.storage.tables import (
    VERSION_GLOB,
    list_complete_versions,
    get_current_version,
    table_exists,
    write_table,
)
from halfstar.streaming.runner import UNLIMITED_FILE_AGE_OPTIONS

MAX_LAYERS = 8
LAYERS_FILE = "_layers.json"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table written one batch at a time."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's rows and return them as read back from storage."""
        columns = StructType.fromDDL(self.schema).names
        return write_table(rows.select(*columns), f"{self.path}/batch-{batch_id:010d}")

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        versions = list_complete_versions(self.spark, f"{self.path}/batch-*")
        latest_versions = {
            posixpath.dirname(version): version for version in versions
        }.values()
        if not latest_versions:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*latest_versions)


class ChangeLog:
    """An append-only log that resolves to the latest row per key. Writes read no existing rows."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._log = AppendTable(spark, path, f"{schema}, _batch BIGINT")
        self._keys = keys

    def starting_with(self, rows: DataFrame) -> ChangeLog:
        """Seed the table with ``rows`` if it has never been written to, and return it."""
        if not table_exists(self._log.spark, f"{self._log.path}/batch-*"):
            self.upsert(rows, -1)
        return self

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Upsert ``rows`` by key and return them as read back from storage."""
        with_batch_id = rows.withColumn("_batch", lit(batch_id).cast("long"))
        return self._log.append(with_batch_id, batch_id).drop("_batch")

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return get_latest_records(self._log.read(), self._keys, ["_batch"]).drop(
            "_batch"
        )

    def stream(self) -> DataFrame:
        """Read the full log as a stream. Rows from a replayed batch may be duplicated."""
        reader = self._log.spark.readStream.options(
            **UNLIMITED_FILE_AGE_OPTIONS
        ).schema(self._log.schema)
        return reader.parquet(f"{self._log.path}/batch-*/{VERSION_GLOB}").drop("_batch")


@dataclass(frozen=True)
class KeyedTable:
    """A bucketed, merge-on-read table in which a batch replaces all rows for the keys it writes.

    The number of buckets is the session's shuffle partition count at the first write. Rows are
    bucketed by a hash of the keys, or by the integer expression ``bucket_by``, which must be the
    same for all rows of a key. A batch adds a delta layer to each bucket it touches, compacts any
    of those that reach ``MAX_LAYERS``, and writes a manifest of every bucket's layers. No other
    buckets are read or written. ``derived`` columns are recomputed on each :meth:`add`.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    derived: Mapping[str, Column] = field(default_factory=dict)
    initial: DataFrame | None = None
    bucket_by: Column | None = None

    def read(
        self, before: int | None = None, having: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the snapshot prior to batch ``before``, started or not.

        If ``having`` is given, the result is semi-joined to it and other buckets are pruned. Its
        columns must determine the bucket and be the same for all rows of a key.
        """
        buckets = self._buckets(before)
        if having is not None:
            bucket_ids = having.select(self._bucket(len(buckets))).distinct()
            buckets = (
                [buckets[bucket_id] for (bucket_id,) in bucket_ids.collect()]
                if any(buckets)
                else []
            )

        def filter_matching(rows: DataFrame) -> DataFrame:
            if having is None:
                return rows
            return lookup(
                rows, having.distinct(), having.columns, "left_semi", having.columns
            )

        if not any(buckets):
            return (
                self._scan([]).drop("_batch")
                if self.initial is None
                else filter_matching(self.initial)
            )
        stored = self._scan([layer for layers in buckets for layer in layers])
        rows = (
            self._newest(filter_matching(stored))
            if max(map(len, buckets)) > 1
            else filter_matching(stored)
        )
        if self.initial is None:
            return rows.drop("_batch")
        unchanged_initial = lookup(
            self.initial, stored.select(*self.keys), self.keys, "left_anti", self.keys
        )
        return rows.drop("_batch").unionByName(filter_matching(unchanged_initial))

    def previous(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows stored prior to ``batch_id`` for the keys in ``rows``."""
        return self.read(before=batch_id, having=rows.select(*self.keys))

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Upsert ``rows`` by key and return them as read back from storage."""
        buckets = self._buckets(before=batch_id)
        name = f"changes-{batch_id:010d}"
        rows = rows.withColumn("_batch", lit(batch_id).cast("long"))
        new_layers = self._write(rows, name, len(buckets))
        for bucket_id, layer in new_layers.items():
            buckets[bucket_id].append(layer)
        if to_compact := [
            layer
            for b in new_layers
            if len(buckets[b]) >= MAX_LAYERS
            for layer in buckets[b]
        ]:
            compacted = self._newest(self._scan(to_compact))
            for bucket_id, layer in self._write(
                compacted, f"whole-{batch_id:010d}", len(buckets)
            ).items():
                buckets[bucket_id] = [layer]
        version = get_current_version(self.spark, f"{self.path}/{name}")
        files.write_text(self.spark, f"{version}/{LAYERS_FILE}", json.dumps(buckets))
        return self._scan(new_layers.values()).drop("_batch")

    def add(self, increments: DataFrame, batch_id: int) -> DataFrame:
        """Add the numeric columns of ``increments`` to each key's totals; return updated rows."""
        sums = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in self.keys
        ]
        totals = (
            union_all([increments, self.previous(increments, batch_id)])
            .groupBy(*self.keys)
            .agg(*sums)
        )
        return self.upsert(totals.withColumns(dict(self.derived)), batch_id)

    def _buckets(self, before: int | None) -> list[list[str]]:
        """Return each bucket's layer paths from the latest manifest prior to batch ``before``."""

        def find_manifests(batch_glob: str) -> list[str]:
            pattern = f"{self.path}/changes-{batch_glob}/{VERSION_GLOB}/{LAYERS_FILE}"
            paths = files.glob_paths(self.spark, pattern)
            return [
                p
                for p in paths
                if before is None or int(p.split("/")[-3][-10:]) < before
            ]

        manifests = (before and find_manifests(f"{before - 1:010d}")) or find_manifests(
            "*"
        )
        if not manifests:
            return [[] for _ in range(get_shuffle_partitions(self.spark))]
        return json.loads(files.read_text(self.spark, manifests[-1]))

    def _bucket(self, num_buckets: int) -> Column:
        bucket_key = xxhash64(*self.keys) if self.bucket_by is None else self.bucket_by
        return pmod(coalesce(bucket_key, lit(0)), lit(num_buckets)).alias("bucket")

    def _write(self, rows: DataFrame, name: str, num_buckets: int) -> dict[int, str]:
        """Write rows partitioned by bucket and return each non-empty bucket's relative path."""
        columns = StructType.fromDDL(self.schema).names
        bucketed = rows.select(*columns, "_batch", self._bucket(num_buckets)).hint(
            "rebalance", "bucket"
        )
        write_table(bucketed, f"{self.path}/{name}", partition_by=["bucket"])
        version = get_current_version(self.spark, f"{self.path}/{name}")
        bucket_paths = files.glob_paths(self.spark, f"{version}/bucket=*")
        return {
            int(p.rpartition("=")[2]): "/".join(p.split("/")[-3:]) for p in bucket_paths
        }

    def _scan(self, layers: Collection[str]) -> DataFrame:
        schema = f"{self.schema}, _batch BIGINT"
        if not layers:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{name}" for name in layers]
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        recency_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("_batch"))
        )
        return rows.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")
