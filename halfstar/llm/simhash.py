"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    struct,
    to_json,
    xxhash64,
)

from halfstar.llm.bloom import filter_and_deduplicate
from halfstar.llm.pigeonring import find_spanning_edges
from halfstar.llm.texts import map_text_batches, iter_chunk_bounds, to_bytes
from halfstar.operators.graph import component_roots
from halfstar.operators.joins import lookup
from halfstar.storage.scratch import materialize, tidies_up

HASH_SEED = 42
WHITESPACE_PATTERN = re.compile(rb"\s")
# Small enough that a batch's per-bit counts fit in a uint16.
SHINGLE_BATCH_SIZE = 50_000


def fingerprint(shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of each ``text`` as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are word
    n-grams, ASCII-lowercased, joined by spaces and counted once per occurrence. A text with fewer
    than ``shingle_words`` words is a single shingle. A null or wordless text has fingerprint 0.
    """

    def hash_text(text: np.ndarray) -> bytes:
        shingles = itertools.chain.from_iterable(
            _iter_shingles_by_chunk(text, shingle_words)
        )
        hashes = map(
            xxhash.xxh64_digest, map(b" ".join, shingles), itertools.repeat(HASH_SEED)
        )
        bit_counts = np.zeros(64, np.int64)
        num_shingles = 0
        while digests := b"".join(itertools.islice(hashes, SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            num_shingles += len(bits)
        return np.packbits(2 * bit_counts > num_shingles).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        data, offsets = to_bytes(texts)
        packed = b"".join(
            hash_text(data[start:end]) for start, end in itertools.pairwise(offsets)
        )
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return map_text_batches(hash_batch, "long")


def _iter_shingles_by_chunk(data: np.ndarray, shingle_words: int) -> Iterator[Iterable]:
    """Yield each chunk's shingles. Chunks end at whitespace and carry trailing words forward."""
    words, num_words = [], 0
    for start, end in iter_chunk_bounds(data, WHITESPACE_PATTERN):
        chunk_words = data[start:end].tobytes().lower().split()
        words, num_words = words[
            max(len(words) - shingle_words + 1, 0) :
        ] + chunk_words, num_words + len(chunk_words)
        yield zip(
            *(itertools.islice(words, offset, None) for offset in range(shingle_words))
        )
    if 0 < num_words < shingle_words:
        yield [words]


@tidies_up
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 2048,
) -> DataFrame:
    """Return each row's ``doc_id``, :func:`fingerprint` and ``component_id`` (its group's min id).

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is a group. Identical fingerprints are deduplicated first, so the number of copies doesn't
    matter. Buckets larger than ``bucket_size`` are split, which never changes the result.

    Texts without words form a group like any other. Duplicate rows are preserved, and other columns
    are ignored. Rows with a null id are grouped too, but ``component_id`` is null only if the group
    has no other id. An empty input returns no rows. Long texts are hashed in chunks, so only the
    longest word ever has to be copied in full.
    """
    fingerprints_df = materialize(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    roots_df = component_roots(
        find_spanning_edges(distinct_df, max_distance, bucket_size)
    )
    linked_df = materialize(
        distinct_df.join(roots_df.toDF("fingerprint", "root"), "fingerprint")
    )
    min_ids_df = materialize(
        linked_df.groupBy("root").agg(F.min("least_id").alias("leader"))
    )
    labelled_df = lookup(linked_df, min_ids_df, ["root"]).select(
        "fingerprint", "leader"
    )
    components_df = distinct_df.join(labelled_df, "fingerprint", "left").select(
        "fingerprint", coalesce("leader", "least_id").alias("component_id")
    )
    return lookup(fingerprints_df, materialize(components_df), ["fingerprint"])


@tidies_up
def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties on id are broken by text hash,
    and among rows with the same id and text an arbitrary one is kept. Only about 1% of texts are
    shuffled, plus any rows with a duplicate id and text.
    """
    row_key = struct(
        isnull("doc_id").alias("missing"), "doc_id", xxhash64("text").alias("text_hash")
    )
    keyed_df = docs.select(row_key.alias("doc_id"), "text")
    groups_df = near_duplicate_groups(keyed_df, shingle_words, max_distance)
    # Use a JSON join key: a struct key would be cast for the join, shuffling the texts again.
    keep_flags_df = groups_df.groupBy(to_json("doc_id").alias("key")).agg(
        bool_or(col("doc_id") == col("component_id")).alias("is_kept"),
        count("*").alias("copies"),
    )
    return filter_and_deduplicate(docs, to_json(row_key), materialize(keep_flags_df))
