"""Score texts with a hidden Markov language model trained on the corpus itself.

Texts are split on whitespace, ASCII-lowercased and terminated with an end-of-text token. States emit the most
frequent words, the end token, and a catch-all class for all other words. Within that class, probabilities are
proportional to add-one smoothed corpus counts, so the model covers the full vocabulary plus an unknown word.

The texts are scanned twice: once to count words and once to stage them as two-byte symbols. Each Baum-Welch
iteration reads all training symbols, and Spark sums the per-partition expected counts. The vocabulary grows
with the corpus, so it stays distributed. Only words above a fixed relative frequency are broadcast, which
bounds the broadcast size. The rest are joined, and the same threshold rules out hot keys in the training data.
"""

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.llm import ragged
from fieldaudit.llm.markov import HiddenMarkovModel, first_counts
from fieldaudit.llm.words import split_at_whitespace, text_chunks, sanitise_text
from fieldaudit.operators import staging

# Sentinel hash for the end-of-text token.
_END_TOKEN = 0
# Maximum training sequence length, and the number of tokens whose forward values are held in memory at once.
_MAX_SEQUENCE_TOKENS = 256
_BATCH_TOKENS = 1 << 18
# Total pseudo-count of each state's emission prior, which follows the corpus distribution.
_PRIOR_TOKENS = 5_000

_ENCODED_SCHEMA = "symbols binary, n_tokens long, n_known long, log_counts double, class_log_counts double, "
_ENCODED_SCHEMA += "n_class long, rare array<long>"


@dataclass(frozen=True)
class _Vocabulary:
    """Frequent tokens with their counts and symbols. An extra trailing entry covers all other tokens."""

    tokens: pd.Index
    counts: np.ndarray
    symbols: np.ndarray
    total: int
    distinct: int

    @property
    def word_class(self) -> int:
        """The catch-all class symbol. It follows the frequent-word symbols and precedes the end symbol."""
        return int(self.symbols[-1])

    def symbol_counts(self) -> np.ndarray:
        counts = np.bincount(self.symbols, self.counts, self.word_class + 2)
        counts[self.word_class] += self.total - self.counts.sum()
        return counts

    def class_size(self) -> float:
        """Return the catch-all class's total count, add-one smoothed over its words and the unknown word."""
        n_class_words = max(self.distinct - self.word_class - 1, 0)
        return self.symbol_counts()[self.word_class] + n_class_words + 1


def score_texts(
    documents: DataFrame,
    held_out: Column,
    states: int = 16,
    iterations: int = 4,
    emitted_words: int = 16_000,
    broadcast_words: int = 2_000_000,
) -> DataFrame:
    """Train on the documents (``doc_id``, ``text``) that are not ``held_out``, then score all documents.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
    and two log10 probabilities of the full text: ``base_score`` under an add-one smoothed unigram model and
    ``score`` under the HMM. Up to ``emitted_words`` words get their own emission probability in each state.
    At most ``broadcast_words`` word counts are broadcast.

    A null or empty text consists of just the end token. Scaling prevents underflow at any text length. A null
    ``held_out`` is treated as false. Duplicate rows and rows with null ids are all counted and returned.
    Frequency ties are broken by hash. With no training rows, every token is unknown. Empty input returns an
    empty result.
    """
    if not 0 <= emitted_words <= (1 << 16) - 2:
        raise ValueError("emitted_words must be between 0 and 65534")
    texts = documents.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        sanitise_text("text").alias("text"),
    )
    partial_counts = (
        texts.where(~F.col("held_out"))
        .select("text")
        .mapInArrow(_count_tokens, "token long, n long")
    )
    counts, metrics = staging.checkpoint_with_metrics(
        partial_counts.groupBy("token").agg(F.sum("n").alias("n")), total=F.sum("n")
    )
    vocabulary = _build_vocabulary(
        counts, metrics["total"] or 0, metrics["rows"], emitted_words, broadcast_words
    )

    key_fields = f"doc_id {dict(texts.dtypes)['doc_id']}, held_out boolean"
    encoded = texts.mapInArrow(
        functools.partial(_encode, vocabulary), f"{key_fields}, {_ENCODED_SCHEMA}"
    )
    encoded = staging.stage_table(
        encoded.withColumn("row", F.monotonically_increasing_id()), "symbols"
    )
    model = _train(
        encoded.where(~F.col("held_out")).select("symbols"),
        vocabulary,
        states,
        iterations,
    )

    @F.arrow_udf("double")
    def score_sequences(symbols: pa.Array) -> pa.Array:
        return pa.array(model.log10_likelihoods(*_unpack_sequences(symbols)))

    rare_stats = (
        staging.join_large(
            encoded.select("row", F.explode("rare").alias("token")), counts, ["token"]
        )
        .groupBy("row")
        .agg(
            F.count("n").alias("rare_known"),
            F.sum(F.log10(F.col("n") + 1)).alias("rare_log_counts"),
        )
    )
    scored = encoded.withColumn("symbol_score", score_sequences("symbols")).drop(
        "symbols", "rare"
    )
    rare_log_counts = F.coalesce("rare_log_counts", F.lit(0.0))
    log_unigram_total = math.log10(vocabulary.total + vocabulary.distinct + 1)
    log_class_total = math.log10(vocabulary.class_size())
    within_class_score = (
        F.col("class_log_counts") + rare_log_counts - F.col("n_class") * log_class_total
    )
    return staging.join_large(scored, rare_stats, ["row"], "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (
            F.col("log_counts")
            + rare_log_counts
            - F.col("n_tokens") * log_unigram_total
        ).alias("base_score"),
        (F.col("symbol_score") + within_class_score).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_at_whitespace(texts)
    tokens = np.insert(words.hashes.view(np.int64), words.bounds[1:], _END_TOKEN)
    return tokens, words.bounds + np.arange(len(words.bounds))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"]
        chunk_counts = (
            np.unique(_tokenize(texts[chunk])[0], return_counts=True)
            for chunk in text_chunks(texts)
        )
        counts = pa.concat_tables(
            pa.table(list(columns), ["token", "n"]) for columns in chunk_counts
        )
        totals = counts.group_by("token", use_threads=False).aggregate([("n", "sum")])
        yield from totals.rename_columns({"n_sum": "n"}).select(
            ["token", "n"]
        ).to_batches()


def _build_vocabulary(
    counts: DataFrame, total: int, n_distinct: int, max_emitted: int, max_broadcast: int
) -> _Vocabulary:
    frequent = counts.where(F.col("n") >= total / max_broadcast).toArrow()
    frequent = frequent.sort_by([("n", "descending"), ("token", "ascending")])
    tokens = frequent["token"].to_numpy()
    frequencies = frequent["n"].to_numpy()
    # Keep singletons in the catch-all class so each state can estimate its rate of unseen words.
    emitted_idx = np.flatnonzero((frequencies > 1) & (tokens != _END_TOKEN))[
        :max_emitted
    ]
    symbols = np.full(len(tokens) + 1, len(emitted_idx), np.uint16)
    symbols[emitted_idx] = np.arange(len(emitted_idx))
    symbols[np.flatnonzero(tokens == _END_TOKEN)] = len(emitted_idx) + 1
    return _Vocabulary(
        pd.Index(tokens), np.append(frequencies, 0), symbols, total, n_distinct
    )


def _encode(
    vocabulary: _Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    log_counts = np.log10(vocabulary.counts + 1)
    for batch in batches:
        for chunk in text_chunks(batch["text"]):
            tokens, bounds = _tokenize(batch["text"][chunk])
            vocab_idx = vocabulary.tokens.get_indexer(tokens)
            symbols = vocabulary.symbols[vocab_idx]
            token_log_counts = log_counts[vocab_idx]
            is_rare = vocab_idx < 0
            symbols[bounds[1:] - 1] = vocabulary.word_class + 1
            in_class = symbols == vocabulary.word_class
            n_rare = ragged.sum_sequences(is_rare, bounds)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "held_out": batch["held_out"][chunk],
                    "symbols": ragged.to_bytes(symbols, bounds),
                    "n_tokens": np.diff(bounds),
                    "n_known": np.diff(bounds) - n_rare,
                    "log_counts": ragged.sum_sequences(token_log_counts, bounds),
                    "class_log_counts": ragged.sum_sequences(
                        token_log_counts * in_class, bounds
                    ),
                    "n_class": ragged.sum_sequences(in_class, bounds),
                    "rare": ragged.to_lists(
                        tokens[is_rare], ragged.lengths_to_bounds(n_rare)
                    ),
                }
            )


def _unpack_sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = ragged.from_bytes(column)
    return data.view(np.uint16), bounds // 2


def _train(
    sequences: DataFrame, vocabulary: _Vocabulary, states: int, iterations: int
) -> HiddenMarkovModel:
    frequencies = vocabulary.symbol_counts() + 1
    prior = _PRIOR_TOKENS * frequencies / frequencies.sum()
    shape = states, 1 + states + len(prior)
    count_fn = functools.partial(first_counts, states=states, alphabet=len(prior))
    for _ in range(1 + iterations):
        model = HiddenMarkovModel.from_counts(
            _aggregate_counts(sequences, count_fn, shape), prior
        )
        count_fn = model.expected_counts
    return model


def _aggregate_counts(
    sequences: DataFrame,
    count_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Compute a count matrix per partition and sum them in Spark, using one row per matrix column."""
    state_cols = [f"state_{state}" for state in range(shape[0])]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            symbols, bounds = _unpack_sequences(batch["symbols"])
            n_splits = -(-np.diff(bounds) // _MAX_SEQUENCE_TOKENS)
            starts = np.repeat(
                bounds[:-1], n_splits
            ) + _MAX_SEQUENCE_TOKENS * ragged.concat_ranges(
                np.zeros_like(n_splits), n_splits
            )
            bounds = np.append(starts, len(symbols))
            for chunk in ragged.iter_chunks(bounds, _BATCH_TOKENS):
                counts += count_fn(symbols, bounds[chunk.start : chunk.stop + 1])
        events = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch([events, *counts[:, events]], ["event", *state_cols])

    partial_counts = sequences.mapInArrow(
        count_partition, "event long, " + ", ".join(f"{n} double" for n in state_cols)
    )
    totals = (
        partial_counts.groupBy("event")
        .agg(*(F.sum(name).alias(name) for name in state_cols))
        .toArrow()
    )
    counts = np.zeros(shape)
    counts[:, totals["event"].to_numpy()] = [
        totals[name].to_numpy() for name in state_cols
    ]
    return counts
