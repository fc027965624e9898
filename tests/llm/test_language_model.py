"""Tests for the hidden Markov model, using brute-force path enumeration and scores on held-out texts."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldaudit.llm import queries, ragged
from fieldaudit.llm.language_model import score_texts
from fieldaudit.llm.markov import HiddenMarkovModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    add_conflicting_columns,
    tokenize_words,
)
from tests.support import assert_same_rows, get_dirty_data_folder, to_pandas, run_sql

STATES, SYMBOLS = 3, 4
SEQUENCES = [[2], [0, 1, 1, 3, 2], [3, 3], [1, 0, 2, 2, 0]]


@pytest.fixture
def model() -> HiddenMarkovModel:
    counts = np.random.default_rng(0).exponential(9, (STATES, 1 + STATES + SYMBOLS))
    return HiddenMarkovModel.from_counts(counts, np.ones(SYMBOLS))


def to_ragged_array(sequences) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(sequences), ragged.lengths_to_bounds(
        [len(sequence) for sequence in sequences]
    )


def compute_path_probabilities(
    model: HiddenMarkovModel, sequence: list[int]
) -> dict[tuple, float]:
    return {
        path: model.start[path[0]]
        * math.prod(
            model.transition[transition] for transition in itertools.pairwise(path)
        )
        * math.prod(model.emission[pair] for pair in zip(path, sequence))
        for path in itertools.product(range(STATES), repeat=len(sequence))
    }


def test_forward_algorithm_matches_brute_force(model):
    expected = [
        math.log10(sum(compute_path_probabilities(model, sequence).values()))
        for sequence in SEQUENCES
    ]
    assert model.log10_likelihoods(*to_ragged_array(SEQUENCES)) == pytest.approx(
        expected, rel=1e-12
    )


def test_expected_counts_match_brute_force(model):
    expected = np.zeros((STATES, 1 + STATES + SYMBOLS))
    for sequence in SEQUENCES:
        probabilities = compute_path_probabilities(model, sequence)
        for path, probability in probabilities.items():
            transitions = [(a, 1 + b) for a, b in itertools.pairwise(path)]
            for cell in [
                (path[0], 0),
                *transitions,
                *((a, 1 + STATES + s) for a, s in zip(path, sequence)),
            ]:
                expected[cell] += probability / sum(probabilities.values())
    assert model.expected_counts(*to_ragged_array(SEQUENCES)) == pytest.approx(
        expected, rel=1e-4
    )


def test_query_matches_unigram_sql_and_beats_baseline_on_held_out_texts(spark):
    scores_pdf = to_pandas(
        queries.language_model_scores(spark, get_dirty_data_folder())
    )
    assert_same_rows(
        scores_pdf.drop(columns="score"),
        run_sql(queries.UNIGRAM_SCORES_SQL, get_dirty_data_folder()),
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    assert (held_out_pdf.score > held_out_pdf.base_score).mean() > 0.9 and (
        scores_pdf.score < 0
    ).all()


def test_baum_welch_never_decreases_likelihood_and_learns_word_order(model):
    # Symbols 0 and 1 alternate with 2 and 3, so the entropy is one bit per symbol.
    symbols, bounds = to_ragged_array(
        np.random.default_rng(1).integers(2, size=(50, 60)) + np.tile([0, 2], 30)
    )
    log_likelihoods = []
    for _ in range(150):
        model = HiddenMarkovModel.from_counts(
            1e6 * model.expected_counts(symbols, bounds), np.ones(SYMBOLS)
        )
        log_likelihoods.append(
            model.log10_likelihoods(symbols, bounds).sum() / len(symbols)
        )
    assert min(np.diff(log_likelihoods)) > -1e-6 and log_likelihoods[
        -1
    ] == pytest.approx(math.log10(0.5), abs=0.005)


def test_scores_do_not_depend_on_partitioning(spark):
    docs_df = make_documents_df(
        spark,
        [
            " ".join(generate_words(seed, 300, 50, "ab"[seed % 2]))
            for seed in range(100)
        ],
    )
    assert_same_rows(
        *(
            score_texts(docs_df.repartition(n), F.lit(False), iterations=2)
            for n in (1, 7)
        ),
        tolerance=1e-5,
    )


def test_word_probabilities_sum_to_one_with_partially_broadcast_vocabulary(spark):
    train_texts = [" ".join(generate_words(seed, 30, 200)) for seed in range(60)]
    counts = Counter(word for text in train_texts for word in tokenize_words(text))
    docs_df = make_documents_df(spark, [*train_texts, "", "never-seen", *counts])
    scores_df = score_texts(
        docs_df,
        F.col("doc_id") >= 60,
        states=1,
        iterations=1,
        emitted_words=5,
        broadcast_words=90,
    )
    eos, unknown, *known = (
        to_pandas(scores_df.where("held_out")).sort_values("doc_id").itertuples()
    )
    assert 10**eos.score + sum(
        10 ** (word.score - eos.score) for word in [unknown, *known]
    ) == pytest.approx(1)
    probability_ratios = [
        10 ** (word.base_score - unknown.base_score) for word in known
    ]
    assert probability_ratios == pytest.approx([count + 1 for count in counts.values()])
    assert unknown.n_known == 1 and {word.n_known for word in known} == {2}


@pytest.mark.parametrize("held_out", [None, True])
def test_edge_case_rows_get_finite_scores(spark, held_out):
    texts = [text and text[:90_000] for text in EDGE_CASE_TEXTS] + ["one"]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, texts, [None, 1, 2, 3, 4, 5, 6, 3])
    )
    scores_pdf = to_pandas(
        score_texts(docs_df, F.lit(held_out).cast("boolean"), iterations=1)
    )
    assert sorted(scores_pdf.n_tokens) == sorted(
        len(tokenize_words(text)) + 1 for text in texts
    )
    assert np.isfinite(scores_pdf.score).all() and (scores_pdf.score < 0).all()
    assert (
        set(scores_pdf.train_tokens)
        == {scores_pdf.n_known.sum()}
        == {0 if held_out else scores_pdf.n_tokens.sum()}
    )


def test_empty_table(spark):
    assert (
        score_texts(make_documents_df(spark, []), F.lit(False), iterations=1).collect()
        == []
    )
