"""Language identification by a convolutional network over UTF-8 bytes.

The network is that of Kim, "Convolutional Neural Networks for Sentence Classification" (2014):
filters of several widths, the maximum of each over a window, and a softmax. Its input is one-hot,
so a convolution is a sum of table rows. It is trained on a bounded sample and then applied, inside
the scan, to fixed-length windows that cover every text whole.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from halfstar.llm.characters import CASELESS, transliterate_to_ascii
from halfstar.llm.texts import (
    map_text_batches,
    iter_chunk_bounds,
    sanitised_text,
    to_bytes,
    windows,
    with_struct_fields,
)
from halfstar.llm.training import balanced_sample, minimize_with_adam
from halfstar.storage.scratch import materialize, materialize_with_metrics

UNDETERMINED_LANGUAGE = "und"
LETTER_PATTERN = r"\p{L}"
IS_LETTER_BYTE = np.isin(
    np.arange(256), [*string.ascii_letters.encode(), *range(0x80, 0x100)]
)
IS_TRANSLITERATED_LETTER = np.isin(
    np.arange(128), list((string.ascii_letters + CASELESS).encode())
)
LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
PADDING_BYTE = np.uint8(ord(" "))
WINDOW_BYTES, MARGIN_BYTES = 128, 2
WINDOW_BATCH_SIZE = 48
# Training windows end after a length from this range, so some are as short as short texts.
TRAINING_LENGTHS = (8, 3 * WINDOW_BYTES)


@dataclass(frozen=True)
class ByteCNN:
    """``filters`` holds one array per width, indexed by place in the filter, byte and filter."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    biases: np.ndarray

    def convolve(self, batch: np.ndarray) -> list[np.ndarray]:
        """Per width, the responses by place, window and filter; ``batch`` has a column a window."""
        responses = []
        for taps in self.filters:
            places = len(batch) - len(taps) + 1
            response = taps[0].take(batch[:places], axis=0)
            for shift in range(1, len(taps)):
                response += taps[shift].take(batch[shift : shift + places], axis=0)
            responses.append(response)
        return responses

    def classify(
        self, responses: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Per window, the rectified maxima of the filters and the chance of each language."""
        pooled = np.maximum(
            np.hstack([response.max(axis=0) for response in responses]), 0
        )
        logits = pooled @ self.weights + self.biases
        odds = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
        return pooled, odds / odds.sum(axis=1, keepdims=True)

    def gradients(self, batch: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy, by the filters of each width, the weights and the biases."""
        responses = self.convolve(batch)
        pooled, errors = self.classify(responses)
        numbers = np.arange(len(labels))
        errors[numbers, labels] -= 1
        errors /= len(labels)
        blame = np.hsplit(errors @ self.weights.T * (pooled > 0), len(self.filters))
        by_filters = [np.zeros(taps.shape) for taps in self.filters]
        for gradient, response, share in zip(by_filters, responses, blame):
            peaks = response.argmax(axis=0)
            for shift, tap in enumerate(gradient):
                seen = batch[peaks + shift, numbers[:, None]]
                np.add.at(tap, (seen, np.arange(tap.shape[1])), share)
        return [*by_filters, pooled.T @ errors, errors.sum(axis=0)]

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Per text and language, the mean chance over its windows, weighted by their letters."""
        data, offsets = to_bytes(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        stride = WINDOW_BYTES - 2 * MARGIN_BYTES
        for owners, places in windows(offsets, stride, MARGIN_BYTES, WINDOW_BATCH_SIZE):
            batch = _gather_bytes(data, places).astype(np.intp)
            _, chances = self.classify(self.convolve(batch))
            np.add.at(
                totals, owners, chances * IS_LETTER_BYTE[batch].sum(axis=0)[:, None]
            )
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1)


def train_language_network(
    docs: DataFrame,
    max_examples: int = 12_000,
    widths: Sequence[int] = (2, 3, 4),
    filters_per_width: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> ByteCNN:
    """Learn ``lang`` from ``text``, on at most ``max_examples`` rows shared among the languages.

    The tasks draw as many windows as the steps will use, each from a random letter of a whole
    text. Rows without a language or a letter are skipped, and repeated ones count once. With no
    rows left, the network knows no language. Many or similar languages need more filters and steps.
    """
    labelled = docs.select(
        sanitised_text().alias("text"), col("lang").cast("string")
    ).dropna()
    keyed = labelled.withColumn("key", xxhash64("text", "lang"))
    keys = materialize(
        keyed.filter(col("text").rlike(LETTER_PATTERN)).select("lang", "key")
    )
    chosen, found = materialize_with_metrics(
        balanced_sample(keys, "lang", max_examples), n=F.count("*")
    )
    drawn = _sample_windows(steps * WINDOW_BATCH_SIZE // max(found["n"], 1) + 1, seed)
    sample = keyed.join(broadcast(chosen.select("key")), "key")
    examples = sample.select("lang", "key", drawn.alias("windows")).distinct().toArrow()
    examples = examples.sort_by([("lang", "ascending"), ("key", "ascending")])
    labels = examples["lang"].combine_chunks().dictionary_encode()

    random = np.random.default_rng(seed)
    network = ByteCNN(
        labels.dictionary.to_pylist(),
        [
            0.1 * random.standard_normal((w, 256, filters_per_width), np.float32)
            for w in widths
        ],
        0.1
        * random.standard_normal(
            (len(widths) * filters_per_width, len(labels.dictionary))
        ),
        np.zeros(len(labels.dictionary)),
    )
    if len(examples):
        pool = to_bytes(examples["windows"].combine_chunks())[0].reshape(
            -1, WINDOW_BYTES
        )
        truth = labels.indices.to_numpy().repeat(len(pool) // len(examples))
        _train(network, pool, truth, steps, random)
    return network


def _sample_windows(count: int, seed: int) -> Column:
    """``count`` windows of each ``text``, end to end. Equal texts give equal ones."""

    def draw(texts: pa.Array) -> pa.Array:
        data, offsets = to_bytes(texts)
        drawn = []
        for text in np.split(data, offsets[1:-1]):
            random = np.random.default_rng([seed, xxhash.xxh3_64_intdigest(text)])
            starts = _sample_letter_positions(text, count, random) - MARGIN_BYTES
            places = starts[:, None] + np.arange(WINDOW_BYTES)
            drawn.append(
                _gather_bytes(text, np.where(places < len(text), places, -1)).tobytes()
            )
        return pa.array(drawn, pa.binary())

    return map_text_batches(draw, "binary")


def _sample_letter_positions(
    data: np.ndarray, count: int, random: np.random.Generator
) -> np.ndarray:
    """The places of letters drawn evenly from a text: each piece replaces its share of them."""
    drawn, seen = np.zeros(count, np.int64), 0
    for start, end in iter_chunk_bounds(data):
        piece = data[start:end]
        letters = np.flatnonzero(piece & 0xC0 != 0x80)[
            IS_TRANSLITERATED_LETTER[transliterate_to_ascii(piece)]
        ]
        seen += len(letters)
        replaced = random.random(count) * seen < len(letters)
        drawn[replaced] = start + random.choice(letters, replaced.sum())
    return drawn


def _train(
    network: ByteCNN,
    pool: np.ndarray,
    labels: np.ndarray,
    steps: int,
    random: np.random.Generator,
) -> None:
    batches = iter(np.resize(random.permutation(len(pool)), (steps, WINDOW_BATCH_SIZE)))

    def gradients() -> list[np.ndarray]:
        drawn = next(batches)
        lengths = random.integers(*TRAINING_LENGTHS, size=WINDOW_BATCH_SIZE)
        batch = np.where(
            np.arange(WINDOW_BYTES)[:, None] < lengths, pool[drawn].T, PADDING_BYTE
        )
        return network.gradients(batch.astype(np.intp), labels[drawn])

    minimize_with_adam(
        [*network.filters, network.weights, network.biases], gradients, steps, rate=0.04
    )


def identify_languages(docs: DataFrame, network: ByteCNN) -> DataFrame:
    """Add the likeliest language of each whole ``text``, ``lang_pred``, and its chance, ``score``.

    A text that is null or has no letter gets ``und`` and 0, as do all texts if the network knows
    no language. A tie goes to the language that sorts first. Each row is judged alone, by its text
    only. Other columns are kept unless they have one of the two names. An empty input gives no
    rows. However long a text is, a task holds only it and one batch of windows.
    """

    def identify(texts: pa.Array) -> pa.Array:
        chances = np.column_stack([np.zeros(len(texts)), network.chances(texts)])
        chances[~np.asarray(pc.match_substring_regex(texts, LETTER_PATTERN))] = 0
        names = pa.array([UNDETERMINED_LANGUAGE, *network.languages]).take(
            chances.argmax(axis=1)
        )
        return pa.record_batch(
            {"lang_pred": names, "score": chances.max(axis=1)}
        ).to_struct_array()

    return with_struct_fields(
        docs, map_text_batches(identify, "lang_pred string, score double")
    )


def _gather_bytes(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The bytes at some places, with A-Z in lower case, and padding for a negative place."""
    return np.where(
        places < 0, PADDING_BYTE, LOWERCASE_TABLE.take(data.take(places, mode="clip"))
    )
