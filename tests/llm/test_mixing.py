"""Tests for temperature-based source mixing: exponent constraints and per-source token quotas."""

import numpy as np
import pytest

from fieldaudit.llm import queries
from fieldaudit.llm.mixing import Mixture, document_sizes, find_exponent
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_dirty_data_folder, to_pandas

TOKENS = np.array([1_000, 20_000, 900_000])
SOURCES = np.array([2, 1, 1])


def weights(exponent: float) -> np.ndarray:
    raw_weights = np.repeat(TOKENS, SOURCES) ** exponent
    return raw_weights / raw_weights.sum()


def test_exponent_meets_target_entropy_subject_to_epoch_limit():
    unconstrained = weights(find_exponent(TOKENS, SOURCES, 10_000, 0.8, 4))
    assert -(unconstrained * np.log(unconstrained)).sum() == pytest.approx(
        0.8 * np.log(4)
    )
    assert weights(find_exponent(TOKENS, SOURCES, 500_000, 0.8, 4))[
        0
    ] * 500_000 == pytest.approx(4 * 1_000)
    assert find_exponent(TOKENS, SOURCES, 10_000, 0.01, 4) == 1
    with pytest.raises(ValueError, match="epochs"):
        find_exponent(TOKENS, SOURCES, 5_000_000, 0.8, 4)


def test_samples_full_epochs_then_prefix_of_shuffled_blocks_per_source(spark, any_size):
    sources = ["hot"] * 2400 + [""] * 400 + [None] * 200
    rows = [(i, source, i * 37 % 50) for i, source in enumerate(sources)] + [
        (-1, "wordless", None)
    ]
    sizes_df = table(spark, rows, "doc_id long, source string, n_tokens long")
    mixture = Mixture.plan(
        sizes_df, token_budget=60_000, target_entropy=0.95, block_tokens=1_000
    )
    sampled_pdf = to_pandas(mixture.draw(sizes_df)).fillna("none")
    sizes_pdf = to_pandas(sizes_df.dropna(subset="n_tokens")).fillna("none")
    raw_weights = sizes_pdf.groupby("source").n_tokens.sum() ** mixture.exponent
    assert (
        set(sampled_pdf.source) == set(raw_weights.index)
        and not sampled_pdf.duplicated(["doc_id", "epoch"]).any()
    )
    for source, source_pdf in sampled_pdf.groupby("source"):
        assert (
            0
            <= 60_000 * raw_weights[source] / raw_weights.sum()
            - source_pdf.n_tokens.sum()
            < 50
        )
        assert (
            source_pdf.groupby("epoch").size()[:-1]
            == (sizes_pdf.source == source).sum()
        ).all()
    block_counts = (
        sampled_pdf[sampled_pdf.source == "none"]
        .groupby(["block", "epoch"])
        .size()
        .unstack()
    )
    assert (
        list(block_counts) == [0, 1, 2]
        and (block_counts[2].dropna() < block_counts[0][block_counts[2].notna()]).sum()
        <= 1
    )
    assert_same_rows(
        to_pandas(mixture.draw(sizes_df.repartition(5))).fillna("none"), sampled_pdf
    )


def test_query_fills_token_budget_with_near_uniform_source_weights(spark):
    sampled_pdf = to_pandas(
        queries.source_mixture(spark, get_dirty_data_folder())
    ).fillna("none")
    sizes_pdf = to_pandas(
        document_sizes(queries.read_table(spark, get_dirty_data_folder(), "documents"))
    )
    source_weights = sampled_pdf.groupby("source").source_weight.first()
    assert -(source_weights * np.log(source_weights)).sum() == pytest.approx(
        0.999 * np.log(len(source_weights))
    )
    shortfall = (
        source_weights * sizes_pdf.n_tokens.sum()
        - sampled_pdf.groupby("source").n_tokens.sum()
    )
    assert shortfall.between(0, sizes_pdf.n_tokens.max()).all()


def test_single_source_of_edge_case_rows_is_sampled_once_unchanged(spark):
    docs_df = add_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS, [None, 1, 1, 2, None, 3, 4])
    )
    sampled_df = Mixture.plan(document_sizes(docs_df)).draw(docs_df)
    expected_df = docs_df.drop("epoch")
    assert_same_rows(
        to_pandas(sampled_df.where("epoch = 0"))[expected_df.columns], expected_df
    )
    assert sampled_df.where("epoch > 0 AND n_chars > 4").count() == 0


def test_empty_table(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        Mixture.plan(document_sizes(empty_df), token_budget=100)
        .draw(empty_df)
        .collect()
        == []
    )
