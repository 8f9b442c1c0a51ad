"""A text quality classifier: an additive model over language-agnostic, document-level features."""

from __future__ import annotations

import itertools
import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from halfstar.llm.additive_model import AdditiveModel, fit_additive_model
from halfstar.llm.texts import (
    WHITESPACE_BYTES,
    is_oversized_text,
    flatten_non_empty,
    map_text_batches,
    iter_chunk_bounds,
    split_into_chunks,
    split_words,
    to_bytes,
)
from halfstar.llm.training import bounded_sample
from halfstar.storage.scratch import materialize

BYTE_CLASSES = {
    "small_letters": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "blanks": WHITESPACE_BYTES,
    "stops": b".,;:",
    "outbursts": b"!?",
    "symbols": b"#$%&*+<=>@[\\]^_`{|}~",
}
MAX_SHORT_WORD_BYTES = 3
HASH_RANGE_BOUNDS = np.arange(1, 64, dtype=np.uint64) << 58
FEATURES = (
    *BYTE_CLASSES,
    "log_bytes",
    "byte_entropy",
    "log_word_bytes",
    "short_words",
    "log_line_words",
    *(
        f"{metric}_{unit}"
        for unit in ("words", "lines")
        for metric in ("repeated", "top", "echoed")
    ),
)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> AdditiveModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from up to ``max_examples`` texts.

    The tables are joined on ``doc_id``. Null ids and other label values are skipped, duplicate rows
    count once, and a document with both labels is an example of each class. Only features are
    collected to the driver, never the ``text``. With no examples, every text scores 0.5. The
    model's terms are indices into ``FEATURES``.
    """
    valid_labels_df = (
        labels.select("doc_id", "quality").filter(col("quality").isin(0, 1)).distinct()
    )
    matched_df = materialize(
        valid_labels_df.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_df = broadcast(bounded_sample(matched_df, max_examples))
    features = map_text_batches(
        lambda texts: pa.array(list(extract_text_features(texts))), "array<double>"
    )
    training_df = docs.select("doc_id", "text").join(sampled_df, "doc_id")
    training_df = training_df.select(
        "doc_id", "quality", features.alias("features")
    ).distinct()
    examples = bounded_sample(materialize(training_df), max_examples).toArrow()
    matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(matrix, examples["quality"].to_numpy())


def quality_score(model: AdditiveModel) -> Column:
    """Return the probability of label 1 for each full ``text``. Null is scored as an empty text.

    The score depends only on the text, so duplicates score the same and an empty table stays empty.
    Long texts are processed in chunks, keeping 12 bytes per distinct word or line in each chunk.
    """
    return map_text_batches(
        lambda texts: pa.array(model.chances(extract_text_features(texts))), "double"
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Most are fractions of its bytes, words or lines."""
    data, offsets = to_bytes(texts)
    sizes = np.diff(offsets)
    if is_oversized_text(texts):
        histograms = _histograms(data, iter_chunk_bounds(data)).sum(
            axis=0, keepdims=True
        )
        word_stats = _compute_unit_stats_chunked(
            split_into_chunks(texts, WHITESPACE_BYTES, bytes.lower), split_words
        )
        line_stats = _compute_unit_stats_chunked(
            split_into_chunks(texts, b"\n"), _split_lines
        )
    else:
        histograms = _histograms(data, itertools.pairwise(offsets))
        word_stats = _compute_unit_stats(
            *split_words(pc.ascii_lower(texts)), len(texts)
        )
        line_stats = _compute_unit_stats(*_split_lines(texts), len(texts))

    byte_freqs = histograms / np.maximum(sizes, 1)[:, None]
    num_words = np.maximum(word_stats[0], 1)
    num_lines = np.maximum(line_stats[0], 1)
    features = [
        *(
            byte_freqs.take(list(byte_class), axis=1).sum(axis=1)
            for byte_class in BYTE_CLASSES.values()
        ),
        np.log1p(sizes),
        -(byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))).sum(axis=1),
        np.log1p(
            (sizes - histograms[:, list(WHITESPACE_BYTES)].sum(axis=1)) / num_words
        ),
        word_stats[1] / num_words,
        np.log(num_words / num_lines),
        *word_stats[2:] / num_words,
        *line_stats[2:] / num_lines,
    ]
    return np.column_stack(features)


def _histograms(data: np.ndarray, bounds: Iterable[tuple[int, int]]) -> np.ndarray:
    return np.stack(
        [np.bincount(data[start:end], minlength=256) for start, end in bounds]
    )


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return flatten_non_empty(pc.split_pattern(texts, "\n"))


def _compute_unit_stats(
    units: pa.Array, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count the units (words or lines) of each text.

    The result rows are: all units, short units, repeats of any unit, repeats of the most frequent
    unit, and consecutive repeats.
    """
    keys = text_indices << 32 | units.dictionary_encode().indices.to_numpy()
    distinct_keys, counts = np.unique(keys, return_counts=True)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, distinct_keys >> 32, counts - 1)
    is_short = pc.binary_length(units).to_numpy() <= MAX_SHORT_WORD_BYTES
    subsets = (
        text_indices,
        text_indices[is_short],
        text_indices[1:][keys[1:] == keys[:-1]],
    )
    total, num_short, consecutive_repeats = (
        np.bincount(subset, minlength=num_texts) for subset in subsets
    )
    return np.stack(
        [
            total,
            num_short,
            np.bincount(distinct_keys >> 32, counts - 1, num_texts),
            max_repeats,
            consecutive_repeats,
        ]
    )


def _compute_unit_stats_chunked(
    chunks: Iterable[pa.Array], split_fn: Callable
) -> np.ndarray:
    """Compute :func:`_compute_unit_stats` for one chunked text, merging counts by hash range."""
    total = 0
    num_short = 0
    consecutive_repeats = 0
    prev_unit = None
    chunk_counts = []
    for units, _ in filter(lambda result: len(result[0]), map(split_fn, chunks)):
        encoded = units.dictionary_encode()
        unit_ids = encoded.indices.to_numpy()
        total += len(units)
        num_short += (pc.binary_length(units).to_numpy() <= MAX_SHORT_WORD_BYTES).sum()
        consecutive_repeats += (unit_ids[1:] == unit_ids[:-1]).sum() + (
            units[0].as_py() == prev_unit
        )
        prev_unit = units[-1].as_py()
        distinct_units = np.asarray(encoded.dictionary.cast(pa.binary()))
        hash_counts = np.empty(
            len(distinct_units), [("hash", np.uint64), ("times", np.uint32)]
        )
        hash_counts["hash"] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_units), np.uint64
        )
        hash_counts["times"] = np.bincount(unit_ids)
        hash_counts = hash_counts[hash_counts["hash"].argsort()]
        chunk_counts.append(
            np.split(hash_counts, hash_counts["hash"].searchsorted(HASH_RANGE_BOUNDS))
        )

    repeats, max_repeats = total, 0
    for hash_counts in map(np.concatenate, zip(*chunk_counts)):
        counts = np.bincount(
            np.unique(hash_counts["hash"], return_inverse=True)[1], hash_counts["times"]
        )
        repeats = repeats - len(counts)
        max_repeats = max(max_repeats, counts.max(initial=0) - 1)
    return np.array(
        [total, num_short, repeats, max_repeats, consecutive_repeats], float
    )[:, None]
