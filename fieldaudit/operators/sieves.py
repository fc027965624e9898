"""Prefilter rows with a Bloom filter before a shuffle, when there are too many join keys to broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.functions.numbers import bitset_index_and_mask
from fieldaudit.operators import staging


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter, stored as a table of at most ``size`` words that is always small enough to broadcast."""

    words: DataFrame
    key: Sequence[str]
    size: int

    @classmethod
    def of(cls, keys: DataFrame) -> BloomFilter:
        """Build a Bloom filter containing the given keys."""
        size = max(staging.get_limit(keys, staging.BROADCAST_ROWS), 1)
        word_index, mask = _bloom_word_and_mask(keys.columns, size)
        words = keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        return cls(staging.checkpoint(words), keys.columns, size)

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return self._join(df, "left_semi")

    def held_back(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        word_index, mask = _bloom_word_and_mask(self.key, self.size)
        might_contain = (F.col("_word") == word_index) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return df.join(F.broadcast(self.words), might_contain, how)


def attach_sparse(df: DataFrame, lookup_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Like :func:`staging.attach`, for a lookup table that matches few rows. Most unmatched rows skip the shuffle.

    ``df`` may be read twice, so it should derive from a materialised DataFrame.
    """
    lookup_df = staging.checkpoint(lookup_df)
    if staging.is_broadcast(lookup_df):
        return staging.attach(df, lookup_df, by)
    bloom_filter = BloomFilter.of(lookup_df.select(*by))
    return staging.union(
        [
            staging.attach(bloom_filter.passing(df), lookup_df, by),
            bloom_filter.held_back(df),
        ]
    )


def _bloom_word_and_mask(key: Sequence[str], size: int) -> tuple[Column, Column]:
    """Return a key's word index and the mask of its two bits within that word."""
    remaining_hash, first_mask = bitset_index_and_mask(F.xxhash64(*key))
    remaining_hash, second_mask = bitset_index_and_mask(remaining_hash)
    return F.pmod(remaining_hash, F.lit(size)), first_mask.bitwiseOR(second_mask)
