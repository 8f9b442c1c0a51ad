"""Tokenise texts into words, numbers and punctuation marks, and assign each token a shape id."""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.characters import CASELESS, transliterate_to_ascii
from halfstar.llm.pii_patterns import passes_luhn
from halfstar.llm.texts import (
    from_bytes,
    is_oversized_text,
    find_next_boundary,
    lengths_to_offsets,
    iter_chunk_bounds,
    to_bytes,
)

# Cue words that precede or form part of PII, in English, German, French and Spanish.
CUES_BY_CATEGORY = {
    "title": "mr mrs ms miss dr prof herr frau monsieur madame mme señor señora sra",
    "greeting": "dear sincerely regards",
    "nobody": "customer customers client sir sirs madam user member reader readers colleague "
    "colleagues friend friends team all everyone valued guest",
    "name": "name nom nombre",
    "street": "street st avenue ave road rd lane boulevard blvd drive square straße rue calle "
    "avenida",
    "telephone": "tel phone telephone fax mobile call telefon téléphone teléfono",
    "key": "token key apikey secret bearer credentials",
    "password": "password passwd pwd passphrase passwort contraseña",
    "at": "at",
    "dot": "dot",
    "domain": "com org net edu",
}
CUE_WORDS = [word for words in CUES_BY_CATEGORY.values() for word in words.split()]
ASCII_CUE_WORDS = [
    bytes(transliterate_to_ascii(np.frombuffer(cue.encode(), np.uint8))).decode()
    for cue in CUE_WORDS
]
CUE_CATEGORY_IDS = np.array(
    [
        *(
            i
            for i, words in enumerate(CUES_BY_CATEGORY.values(), 1)
            for _ in words.split()
        ),
        0,
    ]
)
SPACE_CHARS = " \t\r\v\f"
PUNCTUATION_CHARS = "\n" + string.punctuation
CARD_DIGIT_COUNTS = range(13, 20)
# Length thresholds for bucketing codes (tokens with both letters and digits) into shapes.
CODE_LENGTH_BOUNDS = (6, 16)
LONG_TOKEN_CHARS = 64

# Shape 0 means no token. Words have three case variants per cue category, and three for non-cues.
FIRST_WORD_SHAPE = 1
FIRST_NUMBER_SHAPE = FIRST_WORD_SHAPE + 3 * (len(CUES_BY_CATEGORY) + 1)
LUHN_NUMBER_SHAPE = FIRST_NUMBER_SHAPE + CARD_DIGIT_COUNTS.start
FIRST_CODE_SHAPE = LUHN_NUMBER_SHAPE + 1
LONG_CODE_SHAPE = FIRST_CODE_SHAPE + len(CODE_LENGTH_BOUNDS)
OTHER_PUNCTUATION_SHAPE = LONG_CODE_SHAPE + 1
AFTER_SPACE_FLAG = 128

BLANK, ALPHANUMERIC, CASELESS_LETTER, MARK = range(4)
CHAR_CLASSES = np.full(128, MARK, np.uint8)
CHAR_CLASSES[list(SPACE_CHARS.encode())] = BLANK
CHAR_CLASSES[list((string.ascii_letters + string.digits).encode())] = ALPHANUMERIC
CHAR_CLASSES[ord(CASELESS)] = CASELESS_LETTER
PUNCTUATION_SHAPES = np.full(128, OTHER_PUNCTUATION_SHAPE, np.uint8)
PUNCTUATION_SHAPES[list((PUNCTUATION_CHARS + CASELESS).encode())] += np.arange(
    1, len(PUNCTUATION_CHARS) + 2, dtype=np.uint8
)


@dataclass(frozen=True)
class Tokens:
    """The concatenated tokens of a batch of texts. Tokens of text n start at ``offsets[n]``.

    ``starts``, ``ends`` and ``text_starts`` are code point offsets into the concatenated texts.
    """

    shapes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    def locate(
        self, first_tokens: np.ndarray, last_tokens: np.ndarray
    ) -> list[np.ndarray]:
        """Return the text index and the start and end code point offsets of each token span."""
        text_indices = self.offsets.searchsorted(first_tokens, "right") - 1
        base_offsets = self.text_starts[text_indices]
        return [
            text_indices,
            self.starts[first_tokens] - base_offsets,
            self.ends[last_tokens] - base_offsets,
        ]


class LongTextTokens:
    """Like :class:`Tokens`, for one long text. Stores only shapes and recomputes positions."""

    def __init__(self, data: np.ndarray):
        self.data, shapes = data, bytearray()
        for chunk_shapes, _, _ in self._pieces():
            shapes.extend(chunk_shapes.data)
        self.shapes = np.frombuffer(shapes, np.uint8)
        self.offsets = np.array([0, len(shapes)])

    def locate(
        self, first_tokens: np.ndarray, last_tokens: np.ndarray
    ) -> list[np.ndarray]:
        """Same as :meth:`Tokens.locate`, but the spans must be in ascending order."""
        span_bounds = np.zeros((2, len(first_tokens)), np.int64)
        tokens_seen = [0, 0]
        for _, *token_bounds in self._pieces() if len(first_tokens) else ():
            for side, (token_indices, positions) in enumerate(
                zip((first_tokens, last_tokens), token_bounds)
            ):
                in_chunk = slice(
                    *token_indices.searchsorted(
                        [tokens_seen[side], tokens_seen[side] + len(positions)]
                    )
                )
                span_bounds[side, in_chunk] = positions[
                    token_indices[in_chunk] - tokens_seen[side]
                ]
                tokens_seen[side] += len(positions)
        return [np.zeros(len(first_tokens), np.int64), *span_bounds]

    def _pieces(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per chunk, the shapes and starts of tokens starting in it and the ends within it.

        One character of left context and ``LONG_TOKEN_CHARS`` of right context are enough to
        determine them.
        """
        data, chars_seen = self.data, 0
        for start, end in iter_chunk_bounds(data):
            context_start, context_end = find_next_boundary(
                data, max(start - 4, 0)
            ), find_next_boundary(data, end + 4 * LONG_TOKEN_CHARS)
            parts = [
                transliterate_to_ascii(data[a:b])
                for a, b in itertools.pairwise((context_start, start, end, context_end))
            ]
            _, char_start, char_end, size = lengths_to_offsets(
                [len(part) for part in parts]
            )
            tokens = _tokenise(np.concatenate(parts), np.array([0, size]))
            starts_in_chunk = (char_start <= tokens.starts) & (tokens.starts < char_end)
            ends = tokens.ends[(char_start < tokens.ends) & (tokens.ends <= char_end)]
            shift = chars_seen - char_start
            yield tokens.shapes[starts_in_chunk], tokens.starts[
                starts_in_chunk
            ] + shift, ends + shift
            chars_seen += char_end - char_start


def tokenise_with_shapes(texts: pa.Array) -> Tokens | LongTextTokens:
    """Tokenise whole texts. Shapes also flag tokens that follow whitespace or start a text."""
    data, _ = to_bytes(texts)
    if is_oversized_text(texts):
        return LongTextTokens(data)
    return _tokenise(
        transliterate_to_ascii(data),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def _tokenise(data: np.ndarray, text_starts: np.ndarray) -> Tokens:
    char_classes = CHAR_CLASSES.take(data)
    prev_classes = np.insert(char_classes, 0, BLANK)
    prev_classes[text_starts] = prev_classes[np.flatnonzero(data == ord("\n")) + 1] = (
        BLANK
    )
    starts = np.flatnonzero(
        (char_classes != BLANK)
        & ((char_classes != prev_classes[:-1]) | (char_classes == MARK))
    )
    tokens = pc.ascii_rtrim(from_bytes(data, np.append(starts, len(data))), SPACE_CHARS)
    lengths = pc.binary_length(tokens).to_numpy()

    is_word = char_classes[starts] == ALPHANUMERIC
    shapes = np.where(is_word, _word_shapes(tokens), PUNCTUATION_SHAPES[data[starts]])
    with_digits = np.flatnonzero(is_word & ~np.asarray(pc.ascii_is_alpha(tokens)))
    shapes[with_digits] = _number_shapes(tokens.take(with_digits))
    shapes[is_word & (lengths >= LONG_TOKEN_CHARS)] = LONG_CODE_SHAPE
    shapes[prev_classes[starts] == BLANK] += AFTER_SPACE_FLAG
    return Tokens(
        shapes, starts.searchsorted(text_starts), starts, starts + lengths, text_starts
    )


def _word_shapes(words: pa.Array) -> np.ndarray:
    cue_indices = (
        pc.index_in(pc.ascii_lower(words), pa.array(ASCII_CUE_WORDS))
        .fill_null(-1)
        .to_numpy()
    )
    shapes = (FIRST_WORD_SHAPE + 3 * CUE_CATEGORY_IDS).astype(np.uint8)[cue_indices]
    non_lowercase = np.flatnonzero(pc.invert(pc.ascii_is_lower(words)))
    is_capitalised = pc.match_substring_regex(words.take(non_lowercase), "^[A-Z]")
    is_upper = pc.ascii_is_upper(words.take(non_lowercase))
    shapes[non_lowercase] += np.where(is_upper, 2, is_capitalised).astype(np.uint8)
    return shapes


def _number_shapes(tokens: pa.Array) -> np.ndarray:
    lengths = pc.binary_length(tokens).to_numpy()
    is_number = pc.ascii_is_decimal(tokens)
    shapes = FIRST_NUMBER_SHAPE + np.minimum(lengths, CARD_DIGIT_COUNTS.start) - 1
    for index in np.flatnonzero(np.isin(lengths, CARD_DIGIT_COUNTS) & is_number):
        if passes_luhn(tokens[index].as_py()):
            shapes[index] = LUHN_NUMBER_SHAPE
    return np.where(
        is_number, shapes, FIRST_CODE_SHAPE + np.digitize(lengths, CODE_LENGTH_BOUNDS)
    )
