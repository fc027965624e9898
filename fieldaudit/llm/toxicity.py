"""Detect toxic passages as the maximal scoring segments of a text's per-word log-odds.

Each discriminative word is scored by the log-odds of its rates in toxic and clean labelled texts, under a
Dirichlet prior centred on equal rates. Words too rare to score individually are pooled by stem, and the rest
share one slightly negative score. A single linear scan finds all maximal segments of those scores. By
extreme-value theory a clean text of n words has about ``(1 + K * n) * exp(-s)`` segments that score s or
more, which gives each passage a length-adjusted p-value. The evidence from all significant passages is
combined with the class prior to give the probability that the text is toxic.

The model is fitted on a bounded sample of the labelled rows. Scoring is one pass without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.llm import ragged
from fieldaudit.llm.minhash import shingle_sets
from fieldaudit.llm.samples import bounded_sample
from fieldaudit.llm.segments import extreme_value_constant, find_maximal_segments
from fieldaudit.llm.words import (
    map_texts,
    split_at_punctuation,
    text_chunks,
    sanitise_text,
)
from fieldaudit.operators import staging

_LABELS = ["toxic", "clean"]
_MIN_RATE_RATIO = 4
_PASSAGE_FIELDS = ["start", "end", "log_odds", "p_value"]
_PREDICTION_SCHEMA = "score double, passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Word-level model. ``log_odds`` holds the scores of ``words``, then ``stems``, then one default score."""

    words: pd.Index
    stems: pd.Index
    log_odds: np.ndarray
    segments_per_word: float
    prior_log_odds: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_labelled: int = 100_000,
        max_words: int = 200_000,
        prior_count: float = 1.0,
    ) -> "ToxicityModel":
        """Fit on at most ``max_labelled`` documents. ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

        Null labels and ids are dropped, and an id with both labels counts as toxic. A word counts once per
        text and about once per near-duplicate cluster, so repetition can't make a harmless word look toxic.
        The model keeps at most ``max_words`` words and as many stems, each smoothed with ``prior_count``
        pseudo-counts. The vocabulary is empty unless both classes are present.
        """
        valid_labels = labels.where(
            F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()
        )
        valid_labels, label_counts = staging.checkpoint_with_metrics(
            valid_labels.groupBy("doc_id").agg(
                F.max(F.col("toxic").cast("boolean")).alias("toxic")
            ),
            toxic=F.count_if("toxic"),
        )
        # Cap the prior so a text without evidence is never classified as toxic, whatever the class balance.
        prior_odds = min(
            (label_counts["toxic"] + 1)
            / (label_counts["rows"] - label_counts["toxic"] + 1),
            0.5,
        )

        sampled_labels = bounded_sample(
            valid_labels, F.col("doc_id"), max_labelled, label_counts["rows"]
        )
        sampled_labels = staging.hint_by_size(
            sampled_labels, min(max_labelled, label_counts["rows"])
        )
        sample = documents.select("doc_id", "text").join(sampled_labels, "doc_id")
        counts, totals = staging.checkpoint_with_metrics(
            _document_frequencies(sample), toxic=F.sum("toxic"), clean=F.sum("clean")
        )
        if not totals["toxic"] or not totals["clean"]:
            return cls(
                pd.Index([], np.int64),
                pd.Index([], np.int64),
                np.zeros(1),
                0.0,
                math.log(prior_odds),
            )

        words = staging.prepare_lookup(
            _select_toxic_features(counts, "word", totals, max_words)
        )
        stem_counts = (
            counts.join(words, "word", "left_anti")
            .groupBy("stem")
            .agg(*map(_sum_label, _LABELS))
        )
        words = words.toArrow().sort_by("word")
        stems = _select_toxic_features(stem_counts, "stem", totals, max_words).toArrow()
        rates = {}
        for label in _LABELS:
            feature_counts = np.concatenate(
                [words[label].to_numpy(), stems[label].to_numpy()]
            )
            feature_counts = np.append(
                feature_counts, max(totals[label] - feature_counts.sum(), 0)
            )
            feature_counts += (
                prior_count * totals[label] / (totals["toxic"] + totals["clean"])
            )
            rates[label] = feature_counts / feature_counts.sum()
        return cls(
            pd.Index(words["word"].to_numpy()),
            pd.Index(stems["stem"].to_numpy()),
            np.log(rates["toxic"] / rates["clean"]),
            extreme_value_constant(rates["clean"], rates["toxic"]),
            math.log(prior_odds),
        )

    def verdict(self, text: str | Column, significance: float = 0.05) -> Column:
        """Return a struct of the ``score`` (0 to 1) and the ``passages`` with a p-value up to ``significance``."""
        return map_texts(
            lambda texts: self._judge(texts, significance), _PREDICTION_SCHEMA, text
        )

    def _judge(self, texts: pa.Array, significance: float) -> pa.StructArray:
        words = split_at_punctuation(texts)
        word_idx = self.words.get_indexer(words.hashes.view(np.int64))
        stem_idx = self.stems.get_indexer(words.stems())
        scores = np.where(
            word_idx < 0,
            self.log_odds[len(self.words) :][stem_idx],
            self.log_odds[word_idx],
        )
        text_idx, first, last, log_odds = _find_text_segments(scores, words.bounds)

        log_trials = np.log1p(self.segments_per_word * np.diff(words.bounds))
        adjusted_scores = log_odds - log_trials[text_idx]
        p_values = -np.expm1(-np.exp(-adjusted_scores))
        significant = np.flatnonzero(p_values <= significance)
        n_passages = np.bincount(text_idx[significant], minlength=len(texts))
        max_scores = -log_trials
        np.maximum.at(max_scores, text_idx, adjusted_scores)
        evidence = np.where(
            n_passages > 0,
            np.bincount(
                text_idx[significant], adjusted_scores[significant], len(texts)
            ),
            max_scores,
        )

        fields = [
            words.spans(first[significant])[0],
            words.spans(last[significant])[1],
            log_odds[significant],
            p_values[significant],
        ]
        passages = pa.StructArray.from_arrays(fields, _PASSAGE_FIELDS)
        probability = 1 / (1 + np.exp(-evidence - self.prior_log_odds))
        return pa.StructArray.from_arrays(
            [
                probability,
                ragged.to_lists(passages, ragged.lengths_to_bounds(n_passages)),
            ],
            ["score", "passages"],
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row of ``doc_id`` and ``text``, returning ``doc_id``, ``score`` and significant ``passages``.

    Passage offsets are in code points, end exclusive. Texts are never truncated. A null or empty text has
    no passages and gets the prior score, which is below 0.5. Identical passages are listed separately.
    Duplicate rows and null ids are preserved, and empty input gives an empty result.
    """
    return documents.select("doc_id", model.verdict("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``text`` scores below the threshold, with all their columns. Null texts are kept."""
    return documents.where(model.verdict("text")["score"] < threshold)


def _find_text_segments(
    scores: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the text index, first and last word indices, and score of every maximal segment."""
    segments = []
    for text_idx in np.flatnonzero(ragged.sum_sequences(scores > 0, bounds)):
        text_scores = scores[bounds[text_idx] : bounds[text_idx + 1]]
        positive_idx = np.flatnonzero(text_scores > 0)
        prefix_sums = np.concatenate([[0], np.cumsum(text_scores)])
        for segment in find_maximal_segments(
            zip(
                prefix_sums[positive_idx].tolist(),
                prefix_sums[positive_idx + 1].tolist(),
            )
        ):
            first, last = bounds[text_idx] + positive_idx[[segment.first, segment.last]]
            segments.append((text_idx, first, last, segment.after - segment.before))
    *indices, log_odds = np.array(segments).reshape(-1, 4).T
    return *(column.astype(np.int64) for column in indices), log_odds


def _document_frequencies(sample: DataFrame) -> DataFrame:
    """Compute each word's document frequency per class. Texts with the same MinHash share a total weight of 1."""

    def min_shingle_hash(texts: pa.Array) -> pa.Array:
        shingles, bounds = shingle_sets(split_at_punctuation(texts), 5)
        return pa.array(np.append(shingles, 0)[bounds[:-1]] * (np.diff(bounds) > 0))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_chunks(batch["text"], 4 << 20):
                words = split_at_punctuation(batch["text"][rows])
                codes, hashes = pd.factorize(words.hashes.view(np.int64))
                stems = np.zeros(len(hashes), np.int64)
                stems[codes] = words.stems()
                codes, bounds = ragged.distinct(codes, words.bounds)
                text_idx = ragged.sequence_indices(bounds)
                frequencies = [
                    np.bincount(codes, batch[label][rows].to_numpy()[text_idx])
                    for label in _LABELS
                ]
                yield pa.record_batch(
                    [hashes, stems, *np.array(frequencies, float)],
                    ["word", "stem", *_LABELS],
                )

    cluster_key = map_texts(min_shingle_hash, "long", "text").alias("family")
    sample = staging.stage_table(
        sample.select("toxic", sanitise_text("text").alias("text"), cluster_key),
        "labelled",
    )
    sample = staging.attach(sample, sample.groupBy("family").count(), ["family"])
    is_toxic = F.col("toxic").cast("double")
    weights = staging.alias_columns(
        toxic=is_toxic / F.col("count"), clean=(1 - is_toxic) / F.col("count")
    )
    schema = "word long, stem long, toxic double, clean double"
    partial_counts = sample.select("text", *weights).mapInArrow(count_words, schema)
    return partial_counts.groupBy("word", "stem").agg(*map(_sum_label, _LABELS))


def _sum_label(label: str) -> Column:
    return F.sum(label).alias(label)


def _select_toxic_features(
    counts: DataFrame, key: str, totals: dict[str, float], max_features: int
) -> DataFrame:
    """Select features strongly associated with toxic texts and significant after multiple-testing correction.

    Weak associations reflect the language and topic of the labelled texts, and would accumulate in long
    texts. So would the mere absence of words associated with clean texts.
    """
    combined_count = F.col("toxic") + F.col("clean")

    def log_likelihood_term(label: str) -> Column:
        expected = combined_count * totals[label] / (totals["toxic"] + totals["clean"])
        return F.when(
            F.col(label) > 0, F.col(label) * F.log(F.col(label) / expected)
        ).otherwise(0.0)

    log_likelihood_ratio = log_likelihood_term("toxic") + log_likelihood_term("clean")
    has_high_ratio = (
        F.col("toxic") / totals["toxic"]
        >= _MIN_RATE_RATIO * F.col("clean") / totals["clean"]
    )
    features = counts.where(
        has_high_ratio & (log_likelihood_ratio > math.log(totals["rows"] + 1))
    )
    return features.orderBy(log_likelihood_ratio.desc(), key).limit(max_features)
