"""Pack document pieces into training sequences using best-fit decreasing bin packing.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Pieces are
hash-partitioned evenly into shards. Spark sorts each shard by descending length and streams it
through a packer that keeps only its open sequences in memory, so the sharding overhead is about one
partially filled sequence per shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from halfstar.llm.rows import unpack_row, pack_row
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import add_running_total
from halfstar.storage.scratch import materialize, materialize_with_metrics

PIECE_KEY_COLUMNS = ("doc_id", "piece")
# Keys with fewer rows than this are not salted, so all their rows go to the same shard.
HOT_KEY_THRESHOLD = 32


def pack_best_fit(
    pieces_df: DataFrame, capacity: int, shard_pieces: int = 50_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packed contiguously from offset 0.

    ``pieces_df`` must have ``doc_id, piece, length``. Ties on length are broken by ``doc_id`` and
    ``piece``. Other columns are preserved unless they share a name with an added column. Duplicate
    rows are packed separately. Pieces whose length is null or outside 1 to ``capacity`` get nulls.
    Empty input returns no rows. The layout is independent of input order and partitioning.
    """
    keyed_df = pieces_df.select(
        pack_row(),
        xxhash64(*PIECE_KEY_COLUMNS, "length").alias("key"),
        monotonically_increasing_id().alias("number"),
    )
    materialized_df, metrics = materialize_with_metrics(keyed_df, n=count("*"))
    n_shards = max(-(-metrics["n"] // shard_pieces), 1)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, packer = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for shard, length in zip(
                batch["shard"].to_pylist(), batch["length"].to_pylist()
            ):
                if shard != current_shard:
                    current_shard = shard
                    packer = BestFitPacker(capacity)
                fits = length is not None and 0 < length <= capacity
                local_id, offset = packer.place(length) if fits else (None, None)
                sequence_ids.append(local_id * n_shards + shard if fits else None)
                offsets.append(offset)
            output_arrays = [
                pa.array(sequence_ids, pa.int64()),
                pa.array(offsets, pa.int64()),
            ]
            yield pa.record_batch(
                [batch["row"], *output_arrays], ["row", "sequence_id", "offset"]
            )

    shard = pmod(xxhash64("key", "copy"), lit(n_shards)).cast("int").alias("shard")
    sharded_df = _with_copy_numbers(materialized_df).select("row", shard, "row.length")
    sorted_df = sharded_df.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", desc("length"), *(f"row.{name}" for name in PIECE_KEY_COLUMNS)
    )
    schema = (
        materialized_df.select("row")
        .schema.add("sequence_id", "long")
        .add("offset", "long")
    )
    packed_df = sorted_df.mapInArrow(pack_partition, schema)
    return unpack_row(packed_df, sequence_id=col("sequence_id"), offset=col("offset"))


def _with_copy_numbers(df: DataFrame) -> DataFrame:
    """Salt the rows of each hot ``key`` with a unique ``copy`` number. Other rows get null."""
    hot_keys_df = (
        df.groupBy("key")
        .count()
        .filter(col("count") >= HOT_KEY_THRESHOLD)
        .select("key")
    )
    hot_keys_df, metrics = materialize_with_metrics(hot_keys_df, n=count("*"))
    if not metrics["n"]:
        return df.withColumn("copy", lit(None).cast("long"))
    hot_rows_df = materialize(
        lookup(df.select("key", "number"), hot_keys_df, ["key"], "left_semi")
    )
    salted_df, _ = add_running_total(hot_rows_df, ["key", "number"], lit(1), "copy")
    return df.join(materialize(salted_df.drop("key")), "number", "left")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into ``sequence_id, ids, doc_ids, offsets`` rows."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences_df = (
        packed_df.dropna(subset="sequence_id").groupBy("sequence_id").agg(pieces)
    )
    return sequences_df.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


class BestFitPacker:
    """Bin packer that indexes open sequences by free space using a max segment tree."""

    def __init__(self, capacity: int):
        self.capacity, self.opened = capacity, 0
        self.first_leaf = 1 << (capacity - 1).bit_length()
        self.largest = [0] * (2 * self.first_leaf)
        self.with_room: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Add a piece to the best-fit sequence or a new one. Return the sequence ID and offset."""
        if self.largest[1] >= length:
            free_space = self._tightest(length)
            sequence_id = self.with_room[free_space].pop()
            self._refresh(free_space)
        else:
            free_space = self.capacity
            sequence_id = self.opened
            self.opened += 1
        if free_space > length:
            self.with_room.setdefault(free_space - length, []).append(sequence_id)
            self._refresh(free_space - length)
        return sequence_id, self.capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self.first_leaf:
            node = 2 * node if self.largest[2 * node] >= length else 2 * node + 1
        return node - self.first_leaf

    def _refresh(self, free_space: int) -> None:
        node = self.first_leaf + free_space
        value = free_space if self.with_room[free_space] else 0
        while node and self.largest[node] != value:
            self.largest[node] = value
            node, value = node // 2, max(value, self.largest[node ^ 1])
