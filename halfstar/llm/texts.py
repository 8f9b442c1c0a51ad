"""Helpers for vectorised text processing in Spark tasks, in size-bounded slices or chunks."""

from __future__ import annotations

import hashlib
import itertools
import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_BYTES = string.whitespace.encode()
CHARACTER_START_PATTERN = re.compile(rb"[^\x80-\xbf]")
SLICE_BYTES = 1 << 20
# Texts larger than this are processed in chunks of roughly this size.
PIECE_BYTES = 1 << 20


def sanitised_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def map_text_batches(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to :func:`sanitised_text`, producing one ``return_type`` value per row."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(text_slice) for text_slice in slices(texts, slice_bytes)]
        )

    # Marked nondeterministic only to stop Spark re-evaluating the UDF for a filter on its result.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()(sanitised_text())


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any columns of the same names."""
    temp_name = "_" * max(map(len, df.columns)) + "record"
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split ``texts`` into consecutive slices that exceed ``slice_bytes`` by at most one text.

    Texts are never split, and an oversized text gets its own slice.
    """
    lengths = pc.binary_length(texts).to_numpy()
    slice_ids = lengths_to_offsets(lengths)[:-1] // slice_bytes
    oversized = np.flatnonzero(lengths > PIECE_BYTES)
    slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    bounds = np.unique(
        np.concatenate([slice_starts, oversized, oversized + 1, [len(texts)]])
    )
    return (texts[start:end] for start, end in itertools.pairwise(bounds))


def is_oversized_text(texts: pa.Array) -> bool:
    """Return whether a slice from :func:`slices` is a single text that needs chunking."""
    return len(texts) == 1 and pc.binary_length(texts)[0].as_py() > PIECE_BYTES


def find_next_boundary(
    data: np.ndarray, start: int, pattern: re.Pattern = CHARACTER_START_PATTERN
) -> int:
    """Return the offset of the first ``pattern`` match from ``start``, or ``len(data)`` if none."""
    match = pattern.search(data, start)
    return match.start() if match else len(data)


def iter_chunk_bounds(
    data: np.ndarray, pattern: re.Pattern = CHARACTER_START_PATTERN
) -> Iterator[tuple[int, int]]:
    """Yield the start and end byte offsets of each chunk, splitting where ``pattern`` matches."""
    start = 0
    while start < len(data):
        end = find_next_boundary(data, start + PIECE_BYTES, pattern)
        yield start, end
        start = end


def split_into_chunks(
    text: pa.Array, separators: bytes, normalise: Callable[[bytes], bytes] = bytes
) -> Iterator[pa.Array]:
    """Yield normalised chunks of a single text, splitting only at ``separators``.

    A segment between separators that is too long for one chunk is replaced by its SHA-256 digest,
    which keeps it distinguishable from other segments.
    """
    data, start = to_bytes(text)[0], 0
    while window := data[start : start + PIECE_BYTES + 1].tobytes():
        size = (
            max(map(window.rfind, separators)) + 1
            if len(window) > PIECE_BYTES
            else len(window)
        )
        chunk = normalise(window[:size])
        if not size:
            segment = data[
                start : find_next_boundary(
                    data, start, re.compile(b"[%s]" % separators)
                )
            ]
            digest = hashlib.sha256()
            for chunk_start, chunk_end in iter_chunk_bounds(segment):
                digest.update(normalise(segment[chunk_start:chunk_end].tobytes()))
            chunk = b"\0" + digest.hexdigest().encode()
            size = len(segment)
        yield pa.array([chunk], pa.string())
        start += size


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets; the inverse of :func:`to_bytes`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all ``WORD_PATTERN`` matches in order, with the index of each one's source text."""
    return flatten_non_empty(pc.ascii_split_whitespace(texts))


def flatten_non_empty(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the non-empty strings of all lists in order, with each one's parent list index."""
    values = lists.flatten()
    is_non_empty = pc.binary_length(values).to_numpy() > 0
    return (
        values.filter(is_non_empty),
        pc.list_parent_indices(lists).to_numpy()[is_non_empty],
    )


def windows(
    offsets: np.ndarray, stride: int, margin: int, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Generate sliding windows over each run, with ``stride`` items plus ``margin`` on each side.

    Yields batches of each window's run index and a matrix of item indices with one column per
    window. Positions outside the window's run are padded with -1.
    """
    window_offsets = lengths_to_offsets(-(-np.diff(offsets) // stride))
    relative_positions = np.arange(-margin, stride + margin)[:, None]
    for batch_start in range(0, window_offsets[-1], batch_size):
        window_ids = np.arange(
            batch_start, min(batch_start + batch_size, window_offsets[-1])
        )
        run_ids = window_offsets.searchsorted(window_ids, "right") - 1
        indices = (
            offsets[run_ids]
            + stride * (window_ids - window_offsets[run_ids])
            + relative_positions
        )
        indices[(indices < offsets[run_ids]) | (indices >= offsets[run_ids + 1])] = -1
        yield run_ids, indices
