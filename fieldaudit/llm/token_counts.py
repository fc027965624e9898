"""Exact token counts for byte-level BPE vocabularies, using vectorised merges in rank order.

Each task stores the distinct pre-tokens of a chunk of texts as one ragged array of symbols. In each
iteration, every pre-token merges all occurrences of its lowest-ranked pair. Pre-tokens with no mergeable
pair leave the active set with their final symbol count. No shuffle is needed, and only the merge table is
sent to the executors.
"""

import itertools
import json
import os
import sys
import unicodedata
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from fieldaudit.llm import ragged
from fieldaudit.llm.words import map_texts, sanitise_text

# The pre-tokenization pattern used by byte-level tokenizers.
_PRE_TOKEN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Each distinct pre-token is merged once per chunk, so larger chunks benefit more from deduplication.
_CHUNK_BYTES = 3 << 20


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules in rank order: the input symbol ``pairs`` and the resulting ``merged`` symbols."""

    byte_symbols: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    special_strings: tuple[str, ...]
    unknown_letters: str

    def token_count(self, text: str | Column) -> Column:
        """Return a column of token counts. Special tokens in the text count as one each, and none are added."""
        return map_texts(self.count_texts, "long", text, _CHUNK_BYTES)

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Count the tokens of each text in a chunk."""
        special_tokens = sorted(self.special_strings, key=len, reverse=True)
        special_pattern = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        )
        parts = [special_pattern.split(text) for text in texts.to_pylist()]
        matches = map(
            regex.compile(self._pattern_for(texts)).findall,
            itertools.chain.from_iterable(parts),
        )
        pre_tokens = pa.array(matches, pa.list_(pa.string()))

        encoded = pre_tokens.flatten().dictionary_encode()
        counts = self.surviving_symbols(*ragged.from_bytes(encoded.dictionary))
        tokens_per_part = ragged.sum_sequences(
            counts[encoded.indices.to_numpy()], pre_tokens.offsets.to_numpy()
        )
        part_counts = np.array([len(text_parts) for text_parts in parts])
        return pa.array(
            ragged.sum_sequences(tokens_per_part, ragged.lengths_to_bounds(part_counts))
            + part_counts
            - 1
        )

    def surviving_symbols(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the symbol count of each non-empty byte sequence after applying all BPE merges."""
        no_merge_rank = len(self.pairs)
        symbols = self.byte_symbols[data]
        lengths = np.diff(bounds)
        symbol_counts = lengths.copy()
        pending = np.arange(len(lengths))
        # Each position holds the rank of the pair starting there; a sequence's last symbol starts no pair.
        ranks = self._ranks(symbols, np.arange(len(symbols)))
        while len(pending):
            ranks[bounds[1:] - 1] = no_merge_rank
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            can_merge = min_ranks < no_merge_rank
            keep_mask = np.repeat(can_merge, lengths)
            merge_indices = _drop_overlapping_merges(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[merge_indices] = self.merged[ranks[merge_indices]]
            keep_mask[merge_indices + 1] = False

            lengths = (lengths - np.diff(np.searchsorted(merge_indices, bounds)))[
                can_merge
            ]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            pending = pending[can_merge]
            symbol_counts[pending], bounds = lengths, ragged.lengths_to_bounds(lengths)
            merge_indices = np.cumsum(keep_mask)[merge_indices] - 1
            changed_indices = np.concatenate([merge_indices - 1, merge_indices])
            ranks[changed_indices] = self._ranks(symbols, changed_indices)
        return symbol_counts

    def _pattern_for(self, texts: pa.Array) -> str:
        """Return the pre-tokenization pattern for ``texts``.

        The variant that treats unsupported letters and digits as punctuation is slow and rarely needed.
        """
        unsupported = f"[{self.unknown_letters}]"
        if (
            not self.unknown_letters
            or not pc.any(pc.match_substring_regex(texts, unsupported)).as_py()
        ):
            return _PRE_TOKEN_PATTERN
        return "(?V1)" + regex.sub(
            r"\\p\{.\}",
            lambda match: f"[{match[0]}--{unsupported}]",
            _PRE_TOKEN_PATTERN,
        )

    def _ranks(self, symbols: np.ndarray, indices: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(
            _pair_keys(symbols[indices], symbols.take(indices + 1, mode="wrap"))
        )
        return np.where(ranks < 0, len(self.pairs), ranks).astype(np.int32)


def read_merges(filename: str, tokenizer_dir: str | None = None) -> MergeTable:
    """Load a merge table from a tokenizer JSON file. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    config = json.loads(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename).read_text(
            encoding="utf-8"
        )
    )
    if not _is_plain_byte_level(config):
        raise ValueError(
            f"{filename} is not a byte-level BPE vocabulary without further text processing"
        )
    vocab = config["model"]["vocab"]
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    ]
    left, right, merged = np.array(
        [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int32
    ).T
    return MergeTable(
        np.array([vocab[char] for char in _bytes_to_unicode()], np.int32),
        pd.Index(_pair_keys(left, right)),
        merged,
        tuple(token["content"] for token in config["added_tokens"]),
        _unsupported_char_ranges(),
    )


def count_tokens(documents: DataFrame, merge_table: MergeTable) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each (``doc_id``, ``text``) row.

    Texts are never truncated; null and empty texts have zero bytes and zero tokens. Duplicate rows and null
    ids are preserved. Empty input returns an empty result.
    """
    return documents.select(
        "doc_id",
        F.octet_length(sanitise_text("text")).cast("long").alias("n_bytes"),
        merge_table.token_count("text").alias("n_tokens"),
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) * 0x7FFFFFFF + right


def _drop_overlapping_merges(indices: np.ndarray) -> np.ndarray:
    """Keep every other index in each consecutive run, since ``aaa`` merges only its first two symbols."""
    is_run_start = np.diff(indices, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, indices, 0))
    return indices[(indices - run_start) % 2 == 0]


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible bytes to themselves, the rest to U+0100 onwards."""
    placeholders = map(chr, itertools.count(256))
    return [
        c if c.isprintable() and c != " " else next(placeholders)
        for c in map(chr, range(256))
    ]


def _unsupported_char_ranges() -> str:
    """Return regex ranges of the letters and digits too new for the tokenizers library's Unicode tables."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    new_chars = (
        c
        for c in regex.findall(r"[\p{L}\p{N}]", all_chars)
        if unicodedata.category(c) == "Cn"
    )
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    code_points = np.array(
        [ord(c) for c in new_chars if len(pre_tokenize(f"!{c}")) == 1]
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs if len(run))


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_settings = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(model.get(option) for option in options),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_settings)
    )
