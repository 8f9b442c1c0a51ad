"""Encode texts with a ``tokenizers`` file and split the ids into pieces that fit a sequence."""

from __future__ import annotations

import array
import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode
from tokenizers import Tokenizer

from halfstar.llm.texts import (
    from_bytes,
    is_oversized_text,
    find_next_boundary,
    lengths_to_offsets,
    positions_within_runs,
    sanitised_text,
    slices,
    split_words,
    to_bytes,
)

ID_TYPE = np.dtype("<u4")
ID_LIST_TYPE = pa.list_(pa.uint32())
TEXT_BATCH_BYTES = 4 << 20
TOKENIZER_BYTES_AT_ONCE = 32 << 10
OVERLAP_BYTES, CUTS_TRIED = 1024, 256
IDS_AT_ONCE = 1 << 20
REMEMBERED_BYTES = 28 << 20

IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
IS_WHITESPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
# Per-word encoding is enabled only if it matches direct encoding on this text.
PROBE_TEXT = (
    " The cat's  Hat, naïve.\n\tIt ends... At 12.5, x,y <|endoftext|> Done.\r\n\x0b\x0c"
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split the ids into pieces of ``max_length``.

    Returns ``doc_id, piece, start, length`` and ``ids``, packed as little-endian uint32. The last
    piece of a text may be shorter. Other columns are ignored. A null or empty text produces only
    the end id. Rows are processed independently, so duplicate rows produce duplicate pieces and a
    null ``doc_id`` is kept. An empty input returns no rows. Long texts are encoded and emitted
    incrementally, so a task needs little memory beyond the text itself. ``tokenizer_file`` is read
    only on the driver.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder here keeps its cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(broadcast.value["definition"])
        for doc_ids, texts in (batch.columns for batch in batches):
            for text_slice in slices(texts, TEXT_BATCH_BYTES):
                slice_doc_ids = doc_ids[: len(text_slice)]
                doc_ids = doc_ids[len(text_slice) :]
                for first_piece, pieces in _pieces(
                    broadcast.value["encoder"], text_slice, end_id, max_length
                ):
                    first_pieces = np.full(len(text_slice), first_piece, np.int32)
                    yield pa.record_batch(
                        {
                            "doc_id": slice_doc_ids,
                            "first": first_pieces,
                            "pieces": pieces,
                        }
                    )

    texts = docs.select("doc_id", sanitised_text().alias("text"))
    schema = texts.selectExpr(
        "doc_id", "0 first", "array(binary(NULL)) pieces"
    ).schema.toNullable()
    encoded = texts.mapInArrow(encode_partition, schema)
    return encoded.select(
        "doc_id", "first", posexplode("pieces").alias("place", "ids")
    ).selectExpr(
        "doc_id",
        "first + place AS piece",
        f"bigint(first + place) * {max_length} AS start",
        f"length(ids) div {ID_TYPE.itemsize} AS length",
        "ids",
    )


class CachingEncoder:
    """Tokenizer wrapper that caches ids per word if the tokenizer ignores whitespace and case."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = pa.array([], pa.string())
        self.word_ids = pa.array([], ID_LIST_TYPE)
        probe = pa.array([PROBE_TEXT])
        self.words_stand_alone = self._by_word(probe).equals(self._directly(probe))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        return self._by_word(texts) if self.words_stand_alone else self._directly(texts)

    def stream(self, data: np.ndarray) -> Iterator[list[int]]:
        """Yield the token ids of one text's bytes incrementally, using overlapping windows.

        The window advances only at a split point from which the current and next windows produce
        the same tokens. Byte pair encoding has a unique result in which all adjacent tokens are
        compatible, so this holds even inside an arbitrarily long word. If there is no such split
        point, the window grows instead.
        """
        start, end, ids = 0, 0, []
        while end < len(data):
            if overlap := self._shared_tail(data, start, end, ids):
                split_point, tail_ids = overlap
                next_end = find_next_boundary(
                    data, split_point + TOKENIZER_BYTES_AT_ONCE
                )
                next_ids = self._ids(data[split_point:next_end])
                prefix_length = (len(tail_ids) + 1) // 2
                if next_ids[:prefix_length] == tail_ids[:prefix_length]:
                    yield ids[: len(ids) - len(tail_ids)]
                    start, end, ids = split_point, next_end, next_ids
                    continue
            end = find_next_boundary(
                data, end + max(end - start, TOKENIZER_BYTES_AT_ONCE)
            )
            ids = self._ids(data[start:end])
        yield ids

    def _shared_tail(
        self, data: np.ndarray, start: int, end: int, ids: list[int]
    ) -> tuple[int, list[int]] | None:
        """Find a split point near the window's end whose tail encodes to a suffix of ``ids``."""
        split_point = max(end - OVERLAP_BYTES, start)
        for _ in range(CUTS_TRIED):
            split_point = find_next_boundary(data, split_point + 1)
            if end - split_point < OVERLAP_BYTES // 2:
                break
            tail_ids = self._ids(data[split_point:end])
            if (
                len(tail_ids) <= len(ids)
                and ids[len(ids) - len(tail_ids) :] == tail_ids
            ):
                return split_point, tail_ids
        return None

    def _ids(self, data: np.ndarray) -> list[int]:
        texts = [data.tobytes().decode()]
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids

    def _directly(self, texts: pa.Array) -> pa.ListArray:
        id_arrays = [pa.array([], ID_LIST_TYPE)]
        for text_slice in slices(texts, TOKENIZER_BYTES_AT_ONCE):
            # Only the last text in a slice can exceed the tokenizer batch size, so stream that one.
            short_texts, last_text = (
                text_slice[:-1].to_pylist(),
                to_bytes(text_slice[-1:])[0],
            )
            encodings = self.tokenizer.encode_batch_fast(
                short_texts, add_special_tokens=False
            )
            streamed_ids = [
                token_id for ids in self.stream(last_text) for token_id in ids
            ]
            id_arrays.append(
                pa.array(
                    [*(encoding.ids for encoding in encodings), streamed_ids],
                    ID_LIST_TYPE,
                )
            )
        return pa.concat_arrays(id_arrays)

    def _by_word(self, texts: pa.Array) -> pa.ListArray:
        words, text_indices = split_words(_normalise_words(texts))
        dict_encoded = words.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        word_offsets = text_indices.searchsorted(np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        if self.words.nbytes + self.word_ids.nbytes > REMEMBERED_BYTES:
            # Frequent words tend to appear early, so evict the newer half of the cache.
            half = len(self.words) // 2
            self.words, self.word_ids = self.words[:half], self.word_ids[:half]
        # Look up cached words in the input, rather than the reverse, to keep the hash table small.
        input_indices = pc.index_in(self.words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        self.word_ids = pa.concat_arrays([self.word_ids, self._directly(new_words)])
        self.words = pa.concat_arrays([self.words, new_words])
        return self.word_ids.take(cache_indices)


def _normalise_words(texts: pa.Array) -> pa.Array:
    """Lowercase initial capitals and split off commas and periods to reduce word cardinality."""
    data, offsets = to_bytes(texts)
    data = np.append(data, np.uint8(ord(" ")))
    capitals = np.flatnonzero((data >= ord("A")) & (data <= ord("Z")))
    # Skip capitals followed by non-ASCII: a combining accent may compose with only one case.
    data[
        capitals[IS_WHITESPACE[data[capitals - 1]] & (data[capitals + 1] < 0x80)]
    ] |= 0x20
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    punctuation = punctuation[IS_ASCII_LETTER[data[punctuation - 1]]]
    return from_bytes(
        np.insert(data, punctuation, ord(" ")),
        offsets + punctuation.searchsorted(offsets),
    )


def _pieces(
    encoder: CachingEncoder, texts: pa.Array, end_id: int, max_length: int
) -> Iterator[tuple[int, pa.ListArray]]:
    """Yield the first piece index and each text's pieces. Oversized texts may yield many times."""
    if not is_oversized_text(texts):
        ids = encoder.encode(texts)
        lengths = ids.value_lengths().to_numpy().astype(np.int64)
        terminated_ids = np.insert(
            np.asarray(ids.flatten(), ID_TYPE), np.cumsum(lengths), end_id
        )
        yield 0, _split_ids(terminated_ids, lengths + 1, max_length)
        return
    first_piece, buffer = 0, array.array("I")
    for ids in encoder.stream(to_bytes(texts)[0]):
        buffer.extend(ids)
        if (flush_size := len(buffer) - len(buffer) % max_length) >= IDS_AT_ONCE:
            yield first_piece, _split_ids(
                np.array(buffer[:flush_size], ID_TYPE),
                np.array([flush_size]),
                max_length,
            )
            first_piece = first_piece + flush_size // max_length
            buffer = buffer[flush_size:]
    buffer.append(end_id)
    yield first_piece, _split_ids(
        np.array(buffer, ID_TYPE), np.array([len(buffer)]), max_length
    )


def _split_ids(ids: np.ndarray, lengths: np.ndarray, max_length: int) -> pa.ListArray:
    piece_counts = -(-lengths // max_length)
    starts = np.repeat(
        lengths_to_offsets(lengths)[:-1], piece_counts
    ) + max_length * positions_within_runs(piece_counts)
    byte_offsets = np.append(starts, len(ids)) * ID_TYPE.itemsize
    pieces = from_bytes(ids.view(np.uint8), byte_offsets, pa.binary())
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(piece_counts), pa.int32()), pieces
    )
