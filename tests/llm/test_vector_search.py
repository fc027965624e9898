"""Tests for Hilbert curve approximate nearest neighbour search against brute force."""

import itertools

import numpy as np
import pandas as pd
import pytest

from fieldaudit.llm import queries
from fieldaudit.llm.curves import hilbert_keys
from fieldaudit.llm.vector_search import search_neighbours
from tests.llm.corpus import table, add_conflicting_columns
from tests.support import get_data_folder, to_pandas

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results_pdf: pd.DataFrame, vectors: np.ndarray, k: int) -> float:
    """Return recall@k, asserting that each query has k correctly ranked rows with exact scores."""
    dot_products = vectors[::20] @ vectors.T
    dot_products[np.arange(len(dot_products)), np.arange(0, len(vectors), 20)] = -np.inf
    results_pdf = results_pdf.sort_values(
        ["query_id", "score", "vec_id"], ascending=[True, False, True]
    )
    assert results_pdf["rank"].tolist() == [*range(1, k + 1)] * len(dot_products)
    assert results_pdf.score.to_numpy() == pytest.approx(
        dot_products[results_pdf.query_id // 20, results_pdf.vec_id], rel=1e-12
    )
    ground_truth = {
        (20 * q, vec_id)
        for q, top_k in enumerate(np.argsort(-dot_products, kind="stable")[:, :k])
        for vec_id in top_k
    }
    return len(ground_truth & set(zip(results_pdf.query_id, results_pdf.vec_id))) / len(
        ground_truth
    )


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_query_meets_target_recall(spark):
    folder = get_data_folder("sf0.1")
    vectors = np.stack(
        pd.read_parquet(f"{folder}/embeddings.parquet").sort_values("vec_id").embedding
    )
    assert (
        compute_recall(
            to_pandas(queries.nearest_neighbours(spark, folder)),
            vectors.astype(float),
            20,
        )
        >= 0.9
    )


def test_clustered_vectors_need_only_narrow_windows(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(150, 24))[rng.integers(150, size=9000)] + rng.normal(
        0, 0.05, (9000, 24)
    )
    vectors *= rng.uniform(0.97, 1, (9000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    vectors_df = table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result = search_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), k=10, probe_queries=100
    )
    assert (
        result.window < 100
        and compute_recall(to_pandas(result.neighbours), vectors, 10) >= 0.9
    )


def test_shards_heavily_duplicated_vector_and_breaks_ties_by_lowest_id(spark):
    vectors_df = table(
        spark,
        [(i, [1.0, 0.0] if i % 2 else [0.1, i / 1000]) for i in range(400)],
        VECTOR_SCHEMA,
    )
    results_pdf = to_pandas(
        search_neighbours(
            vectors_df, vectors_df.where("vec_id % 2 = 1"), k=3, page_rows=60
        ).neighbours
    )
    neighbour_ids = (
        results_pdf.sort_values("rank").groupby("query_id").vec_id.agg(tuple)
    )
    assert (
        neighbour_ids[3] == (1, 5, 7)
        and set(neighbour_ids[7:]) == {(1, 3, 5)}
        and len(neighbour_ids) == 200
    )


def test_handles_edge_case_rows_and_empty_tables(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [np.nan, 1.0], [np.inf, 1.0]]
    valid_vector_rows = [
        (10, [1.0, 2.0]),
        (10, [1.0, 2.0]),
        (11, [3.0]),
        (12, [-1.0, 0.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = add_conflicting_columns(
        table(spark, [*enumerate(invalid_vectors), *valid_vector_rows], VECTOR_SCHEMA)
    )
    results_df = search_neighbours(
        vectors_df, vectors_df.where("vec_id <= 10")
    ).neighbours
    assert sorted(results_df.collect()) == [(10, 1, 11, 3.0), (10, 2, 12, -1.0)]
    for candidates_df in (vectors_df.limit(0), vectors_df.where("vec_id = 11")):
        empty_df = search_neighbours(
            candidates_df, vectors_df.where("vec_id = 11")
        ).neighbours
        assert empty_df.dtypes == results_df.dtypes and empty_df.collect() == []
