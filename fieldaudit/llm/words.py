"""Tokenise batches of texts into words, represented as 64-bit hashes."""

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldaudit.llm import ragged

# Bytes of text a task processes at a time, sized to keep its arrays in the CPU cache.
CHUNK_BYTES = 1 << 20

_SPACE = 0x20
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str) -> bytes:
    source = string.ascii_uppercase + separators
    target = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(source.encode(), target.encode())


_WHITESPACE_TRANSLATION = _build_translation_table("\t\n\v\f\r")
_PUNCTUATION_TRANSLATION = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts: a flat array of word ``hashes``, with each text's offsets in ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray
    _utf8: np.ndarray
    _text_starts: np.ndarray
    _edges: np.ndarray

    def stems(self) -> np.ndarray:
        """Return each word's first four bytes as an integer stem, shared by most inflections and compounds."""
        starts = self._edges[::2]
        lengths = self._edges[1::2] - self._edges[::2]
        return (
            _sliding_uint64_view(self._utf8)[starts]
            & _BYTE_PREFIX_MASKS[np.minimum(lengths, 4)]
        ).view(np.int64)

    def spans(self, word_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the given words within their texts, in code points."""
        continuations = np.flatnonzero((self._utf8 & 0xC0) == 0x80)
        text_byte_starts = self._text_starts[
            np.searchsorted(self.bounds, word_idx, "right") - 1
        ]
        text_start, start, end = (
            byte_offset - np.searchsorted(continuations, byte_offset)
            for byte_offset in (
                text_byte_starts,
                self._edges[2 * word_idx],
                self._edges[2 * word_idx + 1],
            )
        )
        return start - text_start, end - text_start


def sanitise_text(column: str | Column) -> Column:
    """Cast a column to string, repair invalid UTF-8 and replace nulls with empty strings."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` bytes each, without splitting a text."""
    return ragged.iter_chunks(ragged.from_bytes(texts)[1], chunk_bytes)


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    data_type: str,
    text: str | Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to chunks of a text column in an Arrow UDF, producing one value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in text_chunks(texts, chunk_bytes):
                yield kernel(texts[rows])

    return F.arrow_udf(apply, data_type)(sanitise_text(text))


def word_count(text: str | Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return map_texts(
        lambda texts: pa.array(np.diff(split_at_whitespace(texts).bounds)), "long", text
    )


def split_at_whitespace(texts: pa.Array) -> Words:
    """Tokenise on ASCII whitespace, lowercasing ASCII letters only."""
    data, starts = _normalise_bytes(texts, _WHITESPACE_TRANSLATION)
    return _extract_words(data, starts, data != _SPACE)


def split_at_punctuation(texts: pa.Array) -> Words:
    """Tokenise on whitespace and punctuation, lowercasing all letters."""
    data, starts = _normalise_bytes(pc.utf8_lower(texts), _PUNCTUATION_TRANSLATION)
    is_word_byte = data != _SPACE
    # Match the UTF-8 encodings of Latin-1 symbols, General Punctuation, and CJK Symbols and Punctuation.
    lead_idx = np.flatnonzero((data == 0xC2) | (data == 0xE2) | (data == 0xE3))
    prefixes = data[lead_idx].astype(np.uint16) << 8 | data[lead_idx + 1]
    for width, is_separator in (
        (2, data[lead_idx] == 0xC2),
        (3, np.isin(prefixes, [0xE280, 0xE281, 0xE380])),
    ):
        is_word_byte[lead_idx[is_separator, None] + np.arange(width)] = False
    return _extract_words(data, starts, is_word_byte)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Return one hash per complete sliding window, combining the words at the ascending ``offsets``."""
    n_windows = max(len(hashes) - offsets[-1], 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset, factor in zip(
        offsets, splitmix64(np.array(offsets, np.uint64) + _GOLDEN_RATIO_64) | 1
    ):
        combined += hashes[offset : offset + n_windows] * factor
    return splitmix64(combined)


def _normalise_bytes(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the translated bytes and text offsets, with a space before each text and eight after the last."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, bounds = ragged.from_bytes(pc.binary_join_element_wise(empty, texts, space))
    return (
        np.frombuffer(
            bytearray(data).translate(translation_table) + b" " * 8, np.uint8
        ),
        bounds + 1,
    )


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def _extract_words(
    data: np.ndarray, text_starts: np.ndarray, is_word_byte: np.ndarray
) -> Words:
    edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]

    def hash_blocks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        blocks = (
            _sliding_uint64_view(data)[offsets]
            & _BYTE_PREFIX_MASKS[np.minimum(bytes_left, 8)]
        )
        return splitmix64(blocks ^ bytes_left.view(np.uint64) * _GOLDEN_RATIO_64)

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra_blocks)
    block_offsets = 8 * ragged.concat_ranges(np.ones_like(long_words), n_extra_blocks)
    extra_hashes = hash_blocks(
        starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
    )
    hashes[long_words] += ragged.sum_sequences(
        extra_hashes, ragged.lengths_to_bounds(n_extra_blocks)
    )
    return Words(hashes, np.searchsorted(starts, text_starts), data, text_starts, edges)
