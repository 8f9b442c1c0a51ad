"""Detect and redact PII using regex patterns, plus a CRF tagger for what they can't match."""

from __future__ import annotations

import bisect
import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from halfstar.llm.crf import ConditionalRandomField, fit_crf
from halfstar.llm.pii_patterns import (
    SAFE_SPLIT_PATTERN,
    SPANS_SCHEMA,
    Span,
    sort_by_kind,
    find_pattern_spans,
)
from halfstar.llm.texts import (
    map_text_batches,
    iter_chunk_bounds,
    sanitised_text,
    to_bytes,
    windows,
    with_struct_fields,
)
from halfstar.llm.training import bounded_sample
from halfstar.llm.word_shapes import tokenise_with_shapes

SPAN_LIST_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
STRIDE_TOKENS, MARGIN_TOKENS = 160, 16
WINDOW_BATCH_SIZE = 256


@dataclass(frozen=True)
class Tagger:
    """BIO tagger: label 0 is outside, 2n + 1 begins a ``kinds[n]`` span and 2n + 2 continues it."""

    kinds: list[str]
    field: ConditionalRandomField

    def tag(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Yield ``(text index, span)`` pairs, covering each full text with overlapping windows."""
        tokens = tokenise_with_shapes(texts)
        token_indices, labels = self._inside_spans(tokens.shapes, tokens.offsets)
        kind_ids = (labels + 1) // 2
        is_adjacent = (token_indices == np.roll(token_indices, 1) + 1) & ~np.isin(
            token_indices, tokens.offsets
        )
        is_span_start = ~(
            is_adjacent & (labels % 2 == 0) & (kind_ids == np.roll(kind_ids, 1))
        )
        locations = tokens.locate(
            token_indices[is_span_start], token_indices[np.roll(is_span_start, -1)]
        )
        span_rows = np.column_stack([kind_ids[is_span_start], *locations]).tolist()
        return (
            (text_index, (self.kinds[kind_id - 1], start, end))
            for kind_id, text_index, start, end in span_rows
        )

    def find(self, texts: pa.Array) -> tuple[list[list[Span]], list[list[Span]]]:
        """Return each text's pattern spans, and the tagged spans not contained in any of them."""
        pattern_spans = [[] for _ in range(len(texts))]
        tagged_spans = [[] for _ in range(len(texts))]
        data, offsets = to_bytes(texts)
        for text_index in np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]")):
            pattern_spans[text_index] = sort_by_kind(
                _iter_pattern_spans(data[offsets[text_index] : offsets[text_index + 1]])
            )
        for text_index, span in self.tag(texts):
            tagged_spans[text_index].append(span)
        return pattern_spans, [
            tagged and _drop_overlapping_spans(tagged, matched)
            for tagged, matched in zip(tagged_spans, pattern_spans)
        ]

    def _inside_spans(self, shapes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the ascending indices of tokens with a non-zero label, and their labels."""
        results = [np.zeros((2, 0), np.int64)]
        without_margins = slice(MARGIN_TOKENS, -MARGIN_TOKENS)
        for _, token_indices in windows(
            offsets, STRIDE_TOKENS, MARGIN_TOKENS, WINDOW_BATCH_SIZE
        ):
            labels = self.field.decode(
                np.where(token_indices < 0, 0, shapes[token_indices])
            )[without_margins].T
            results.append(
                np.stack(
                    [token_indices[without_margins].T[labels > 0], labels[labels > 0]]
                )
            )
        return np.hstack(results)


def train_tagger(
    examples_df: DataFrame, max_examples: int = 10_000, steps: int = 200, seed: int = 0
) -> Tagger:
    """Train a tagger on up to ``max_examples`` rows of short ``text`` with labelled ``spans``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points.
    Null texts, lists and spans are treated as empty, and rows are deduplicated. A tagger trained
    on no examples tags nothing.
    """
    training_df = examples_df.select(sanitised_text().alias("text"), "spans")
    return _fit_tagger(bounded_sample(training_df, max_examples).toArrow(), steps, seed)


def _fit_tagger(examples: pa.Table, steps: int, seed: int) -> Tagger:
    spans_per_text = [
        [span for span in spans or () if span and None not in span.values()]
        for spans in examples["spans"].to_pylist()
    ]
    kinds = sorted({span["kind"] for spans in spans_per_text for span in spans})
    tokens = tokenise_with_shapes(examples["text"].combine_chunks())
    token_indices = np.arange(len(tokens.shapes))
    _, starts, ends = tokens.locate(token_indices, token_indices)
    text_slices = [slice(*bounds) for bounds in itertools.pairwise(tokens.offsets)]
    labels = np.zeros(len(token_indices), np.uint8)
    for text_slice, spans in zip(text_slices, spans_per_text):
        for span in spans:
            span_tokens = token_indices[text_slice][
                (ends[text_slice] > span["start"]) & (starts[text_slice] < span["end"])
            ]
            labels[span_tokens] = 2 * kinds.index(span["kind"]) + 2
            labels[span_tokens[:1]] -= 1
    shapes, labels = [tokens.shapes[s] for s in text_slices], [
        labels[s] for s in text_slices
    ]
    return Tagger(kinds, fit_crf(shapes, labels, 2 * len(kinds) + 1, steps, seed))


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Scan each full ``text`` and add two arrays of ``kind, start, end`` spans, in code points.

    ``pattern_spans`` holds the regex matches. ``tagged_spans`` holds the tagger's spans, sorted by
    start and excluding any contained in a pattern span. Null or empty text has no spans. Rows are
    processed independently, so duplicates are kept. Other columns are preserved unless they share
    a name with an added column. Empty input returns no rows. Long texts are processed in chunks,
    retaining one byte per token.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        span_arrays = [pa.array(spans, SPAN_LIST_TYPE) for spans in tagger.find(texts)]
        return pa.StructArray.from_arrays(
            span_arrays, ["pattern_spans", "tagged_spans"]
        )

    return with_struct_fields(
        docs,
        map_text_batches(
            detect_batch, f"pattern_spans {SPANS_SCHEMA}, tagged_spans {SPANS_SCHEMA}"
        ),
    )


def redact_text(tagger: Tagger) -> Column:
    """Return ``text`` with each :func:`detect_pii` span replaced by its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Nulls and texts without spans are
    unchanged. The result depends only on ``text``, so duplicate texts are redacted identically and
    an empty table stays empty. A task holds two copies of a long text in memory while redacting it.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        data, offsets = to_bytes(texts)
        spans_per_text = (
            matched + tagged for matched, tagged in zip(*tagger.find(texts))
        )
        rows = zip(np.split(data, offsets[1:-1]), spans_per_text)
        return pa.array(
            [_redact_spans(text, spans) if spans else None for text, spans in rows],
            pa.string(),
        )

    return coalesce(map_text_batches(redact_batch, "string"), "text")


def _iter_pattern_spans(data: np.ndarray) -> Iterator[Span]:
    """Yield the pattern spans in UTF-8 bytes, scanning in chunks that never split a match."""
    char_offset = 0
    for chunk_start, chunk_end in iter_chunk_bounds(data, SAFE_SPLIT_PATTERN):
        chunk = str(data[chunk_start:chunk_end], "utf-8")
        yield from (
            (kind, char_offset + start, char_offset + end)
            for kind, start, end in find_pattern_spans(chunk)
        )
        char_offset += len(chunk)


def _drop_overlapping_spans(
    spans: Sequence[Span], pattern_spans: Sequence[Span]
) -> list[Span]:
    bounds = sorted(span[1:] for span in pattern_spans)
    starts = [start for start, _ in bounds]
    running_max_end = [0, *itertools.accumulate((end for _, end in bounds), max)]
    return [
        span
        for span in spans
        if running_max_end[bisect.bisect(starts, span[1])] < span[2]
    ]


def _redact_spans(data: np.ndarray, spans: Sequence[Span]) -> bytes:
    spans = sorted(spans, key=lambda span: span[1])
    parts, cursor = [], 0
    for (kind, *_), (start, end) in zip(
        spans, _to_byte_offsets(data, [span[1:] for span in spans])
    ):
        if start >= cursor:
            parts += [data[cursor:start], f"[{kind.upper()}]".encode()]
        cursor = max(cursor, end)
    return b"".join([*parts, data[cursor:]])


def _to_byte_offsets(data: np.ndarray, char_offsets: Sequence) -> np.ndarray:
    """Convert code point offsets to UTF-8 byte offsets."""
    relative_offsets = np.array(char_offsets)
    byte_offsets = np.full(np.shape(char_offsets), len(data))
    for start, end in iter_chunk_bounds(data):
        char_starts = np.flatnonzero(data[start:end] & 0xC0 != 0x80)
        in_chunk = (relative_offsets >= 0) & (relative_offsets < len(char_starts))
        byte_offsets[in_chunk] = start + char_starts[relative_offsets[in_chunk]]
        relative_offsets -= len(char_starts)
    return byte_offsets
