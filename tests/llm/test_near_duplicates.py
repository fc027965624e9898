"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldaudit.llm import graphs, queries
from fieldaudit.llm.minhash import SimilarityConfig
from fieldaudit.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from fieldaudit.operators import staging
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    table,
    add_conflicting_columns,
    tokenize_words,
)
from tests.support import configured, get_dirty_data_folder


def brute_force_clusters(texts: list[str | None]) -> list[tuple]:
    tokenized = [tokenize_words(text) for text in texts]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in tokenized
    ]
    labels = list(range(len(texts)))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and 100 * overlap >= 75 * (
            len(a) + len(b) - overlap
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (i, len(shingle_sets[i]), label, i == label) for i, label in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def families() -> list[str]:
    """Return texts covering several near-duplicate patterns.

    Includes many variants near the similarity threshold, texts sharing a passage, a long transitive chain,
    and pairs at and just below the threshold.
    """
    rng = random.Random(1)
    original = generate_words(1, 120)
    passage = generate_words(2, 60)
    variants = [
        [word if rng.random() > 0.02 else f"edit{i}" for word in original]
        for i in range(250)
    ]
    shared_passage_docs = [
        passage + generate_words(i, rng.randint(2, 25), language=f"own{i}-")
        for i in range(200)
    ]
    chain = [
        [f"link{i}" for i in range(start, start + 60)] for start in range(0, 280, 7)
    ]
    boundary_docs = [
        [f"{n}-{i}" for i in range(size)]
        for n, shorter_size in enumerate((79, 78))
        for size in (104, shorter_size)
    ]
    texts = [
        " ".join(words)
        for words in variants + shared_passage_docs + chain + boundary_docs
    ] + ["Too Short", "too\tshort", "too"]
    rng.shuffle(texts)
    return texts


def test_clusters_match_brute_force(spark, families):
    assert sorted(
        near_duplicate_groups(make_documents_df(spark, families)).collect()
    ) == brute_force_clusters(families)


def test_skewed_buckets_split_into_small_blocks_match_brute_force(spark, families):
    with configured(spark, {staging.BROADCAST_ROWS: 100}):
        groups_df = near_duplicate_groups(
            make_documents_df(spark, families), block_shingles=40_000, crowd_members=50
        )
        assert sorted(groups_df.collect()) == brute_force_clusters(families)


def test_query_matches_brute_force(spark):
    texts = (
        pq.read_table(f"{get_dirty_data_folder()}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert sorted(
        queries.near_duplicates(spark, get_dirty_data_folder()).collect()
    ) == brute_force_clusters(texts)


def test_deduplicates_edge_case_rows_to_one_per_cluster(spark):
    ids = [*range(2 * len(EDGE_CASE_TEXTS)), None, 3, 3]
    docs_df = add_conflicting_columns(
        make_documents_df(
            spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "one", "one", "one"], ids
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        -1 if row.doc_id is None else row.doc_id for row in deduplicated_df.collect()
    ) == list(range(-1, 10))


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_minhash_match_rate_estimates_jaccard_similarity():
    texts = [
        " ".join(f"{pair}-{i}" for i in range(size))
        for pair in range(400)
        for size in (104, 79)
    ]
    signatures = (
        SimilarityConfig()
        .sketches(pa.array(texts))
        .field("signature")
        .flatten()
        .to_numpy()
    )
    minhashes = signatures.view(np.uint16).reshape(400, 2, -1)
    matches = (minhashes[:, 0] == minhashes[:, 1]).sum(axis=1)
    assert matches.mean() == pytest.approx(
        96, abs=1
    ) and matches.var() == pytest.approx(24, rel=0.25)


@pytest.mark.parametrize("compared", [32, 128])
def test_pruning_bound_is_where_posterior_crosses_false_negative_threshold(compared):
    grid = (np.arange(200_000) + 0.5) / 200_000

    def compute_similarity_posterior(matches: int) -> float:
        density = grid**matches * (1 - grid) ** (compared - matches)
        return density[grid >= 0.75].sum() / density.sum()

    min_matches = SimilarityConfig().fewest_matches(compared)
    assert (
        compute_similarity_posterior(min_matches - 1)
        < 1e-6
        <= compute_similarity_posterior(min_matches)
    )


def test_long_shuffled_path_forms_one_connected_component(spark):
    nodes = random.Random(2).sample(range(40), 40)
    components_df = graphs.connected_components(
        table(spark, list(itertools.pairwise(nodes)), "left long, right long")
    )
    assert sorted(components_df.select("node", "root").collect()) == [
        (node, 0) for node in range(1, 40)
    ]
