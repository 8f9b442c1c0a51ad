"""Shared helpers for vector operators, including streaming search over size-bounded shards."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall, lit, size
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.operators.frames import union_all
from halfstar.operators.ordering import top_k

QUERY_BLOCK_SIZE = 4096
MAX_PARTITIONS = 200_000
TASK_SORT_COLUMNS = ("shard", "width", "is_query")

# Returns ``query_id, vec_id, score`` rows for a block of queries.
SearchFunction = Callable[[pa.Table], list[tuple]]


def is_finite_vector() -> Column:
    """Check that ``embedding`` is non-empty and all finite. May return null instead of false."""
    all_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    return (size("embedding") > 0) & all_finite


def select_finite_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` (as doubles) for rows with an id and a finite vector."""
    vectors = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    return vectors.dropna().where(is_finite_vector())


def embeddings_to_matrix(vectors: pa.Table) -> np.ndarray:
    """Stack equal-length embeddings as the rows of a matrix."""
    return (
        vectors["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(vectors), -1)
    )


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by ``vec_id``, keeping the lexicographically smallest embedding."""
    return top_k(vectors, ["vec_id"], ["embedding"], 1).drop("place")


def search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    num_shards: int,
    build_index: Callable[[pa.Table], SearchFunction],
    score_type: pa.DataType,
    block_queries: int,
) -> DataFrame:
    """Run each query against the vectors with the same ``shard`` and dimension.

    ``build_index`` is called once with those vectors, sorted by ascending id. Queries are then
    streamed in blocks, so neither task memory nor indexing cost grows with the number of queries.
    """
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, groups in itertools.groupby(
            _group_consecutive_rows(batches), lambda group: group[0][:2]
        ):
            vector_tables, search = [], None
            for (*_, is_query), table in groups:
                if not is_query:
                    vector_tables.append(table)
                elif vector_tables:
                    search = search or build_index(
                        pa.concat_tables(vector_tables).sort_by("vec_id")
                    )
                    query_blocks = map(pa.table, table.to_batches(block_queries))
                    for matches in filter(None, map(search, query_blocks)):
                        yield pa.record_batch(list(zip(*matches)), schema=schema)

    tagged_dfs = [
        vectors.withColumn("is_query", lit(0)),
        queries.withColumn("is_query", lit(1)),
    ]
    combined_df = union_all(tagged_dfs).withColumn("width", size("embedding"))
    partitioned_df = combined_df.repartitionById(
        min(num_shards, MAX_PARTITIONS), "shard"
    )
    sorted_df = partitioned_df.sortWithinPartitions(*TASK_SORT_COLUMNS)
    return sorted_df.mapInArrow(search_partition, from_arrow_schema(schema))


def rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` scores with a 1-based ``rank``, breaking ties by smaller id."""
    top_matches = top_k(matches, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _group_consecutive_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.Table]]:
    """Yield ``(key, rows)`` for each run of rows in a batch with equal ``TASK_SORT_COLUMNS``."""
    for batch in batches:
        keys = np.column_stack([batch[name] for name in TASK_SORT_COLUMNS])
        boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
        for start, end in itertools.pairwise([0, *boundaries, len(keys)]):
            yield keys[start].tolist(), pa.table(batch[start:end])
