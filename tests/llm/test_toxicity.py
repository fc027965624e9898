"""Tests for toxic passage detection: maximal segment search, score calibration and held-out accuracy."""

import itertools

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldaudit.llm import queries
from fieldaudit.llm.segments import extreme_value_constant, find_maximal_segments
from fieldaudit.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    table,
    add_conflicting_columns,
)
from tests.support import get_data_folder, to_pandas

# Nonsense words that stand in for toxic terms.
INSULTS = ["blörk", "snarg", "wubble"]
LABEL_SCHEMA = "doc_id long, toxic int"


def brute_force_max_segments(
    prefix_sums: list[int], start: int, end: int
) -> list[tuple[int, int]]:
    """Find the shortest highest-scoring segment, then recurse to its left and right."""
    pairs = itertools.combinations(range(start, end + 1), 2)
    score, _, low, high = max(
        ((prefix_sums[b] - prefix_sums[a], a - b, a, b) for a, b in pairs),
        default=(0,) * 4,
    )
    return (
        [
            *brute_force_max_segments(prefix_sums, start, low),
            (low, high),
            *brute_force_max_segments(prefix_sums, high, end),
        ]
        if score > 0
        else []
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(-5, 4), max_size=30))
def test_linear_scan_finds_all_maximal_segments(scores):
    prefix_sums = [0, *itertools.accumulate(scores)]
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        (prefix_sums[i], prefix_sums[i + 1]) for i in positive_indices
    )
    assert [
        (positive_indices[s.first], positive_indices[s.last] + 1) for s in segments
    ] == brute_force_max_segments(prefix_sums, 0, len(scores))


def test_calibration_predicts_max_segment_scores_of_random_texts():
    background = np.array([0.02, 0.08, 0.3, 0.6])
    target = np.array([0.11, 0.19, 0.3, 0.4])
    steps = np.random.default_rng(1).choice(
        np.log(target / background), (2000, 1000), p=background
    )
    walks = np.pad(steps, ((0, 0), (1, 0))).cumsum(axis=1)
    max_scores = (walks - np.minimum.accumulate(walks, axis=1)).max(axis=1)
    predicted = 1 - np.exp(
        -extreme_value_constant(background, target) * 1000 * np.exp(-6.5)
    )
    assert (max_scores >= 6.5).mean() == pytest.approx(predicted, rel=0.25)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    texts = [
        " ".join(
            generate_words(i, 40) + INSULTS * (i % 5 == 0) + generate_words(-i, 40)
        )
        for i in range(400)
    ]
    duplicates = [f"{texts[0]} harmless"] * 200
    labels = [(i, int(i % 5 == 0 or i >= 400)) for i in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    return ToxicityModel.fit(
        add_conflicting_columns(make_documents_df(spark, texts + duplicates)),
        table(spark, labels, LABEL_SCHEMA),
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    text = f"été BLÖRK, snarg! {'w1 ' * 400_000}“wubble w2 snarg”"
    clean, toxic = score_toxicity(
        make_documents_df(spark, ["harmless " * 5, text]), model
    ).collect()
    assert [text[p.start : p.end] for p in toxic.passages] == [
        "BLÖRK, snarg",
        "wubble w2 snarg",
    ]
    assert clean.score < 0.5 < toxic.score and not clean.passages


def test_edge_case_rows_are_not_flagged_and_keep_their_columns(spark, model):
    docs_df = add_conflicting_columns(
        make_documents_df(
            spark, [*EDGE_CASE_TEXTS, "snarg wubble"], [None, None, 1, 1, 2, 3, 4, None]
        )
    )
    assert drop_toxic(docs_df, model).collect() == docs_df.collect()[:-1]
    assert all(
        0 < row.score < 0.5 for row in score_toxicity(docs_df, model).collect()[:-1]
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)], [(0, 1), (1, 0)]])
def test_flags_no_documents_with_too_few_labels(spark, labels):
    docs_df = make_documents_df(spark, ["snarg", "fine words", None])
    assert (
        drop_toxic(
            docs_df, ToxicityModel.fit(docs_df, table(spark, labels, LABEL_SCHEMA))
        ).count()
        == 3
    )


def test_model_fit_on_capped_label_sample_detects_toxic_documents(spark):
    docs_df = make_documents_df(
        spark,
        [" ".join(generate_words(i, 40) + INSULTS * (i % 4 == 0)) for i in range(900)],
    )
    labels_df = table(spark, [(i, int(i % 4 == 0)) for i in range(900)], LABEL_SCHEMA)
    assert (
        drop_toxic(
            docs_df, ToxicityModel.fit(docs_df, labels_df, max_labelled=100)
        ).count()
        == 675
    )


def test_toxic_labels_in_only_one_language_cause_no_false_positives(spark):
    texts = [
        " ".join(generate_words(i, 40, 50, "ab"[i % 2]) + INSULTS * (i % 4 == 0))
        for i in range(400)
    ]
    docs_df = make_documents_df(
        spark, [*texts, " ".join(generate_words(0, 5000, 50, "a"))]
    )
    labels_df = table(spark, [(i, int(i % 4 == 0)) for i in range(400)], LABEL_SCHEMA)
    assert drop_toxic(docs_df, ToxicityModel.fit(docs_df, labels_df)).count() == 301


def test_predicts_held_out_labels(spark):
    folder = get_data_folder("sf0.1")
    scores_pdf = to_pandas(queries.toxicity_scores(spark, folder))
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(f"{folder}/labels.parquet")
    )
    positive_rates = held_out_pdf.groupby("toxic").predicted.mean()
    assert (
        len(scores_pdf) == 10_000
        and positive_rates[1] > 0.9
        and positive_rates[0] < 0.02
    )
