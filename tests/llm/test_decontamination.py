"""Tests that decontamination detects injected benchmark passages despite word substitutions and keeps clean texts."""

import itertools
import random
import re

import pandas as pd
import pytest

from fieldaudit.llm import queries
from fieldaudit.llm.decontamination import (
    SEED_MASKS,
    drop_contaminated,
    find_overlaps,
    mark_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    table,
    add_conflicting_columns,
)
from tests.support import get_dirty_data_folder, to_pandas

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    ("length", "substitutions"), [(8, 1), (12, 2), (15, 3), (20, 4)]
)
def test_seed_masks_tolerate_substitutions_at_any_position(length, substitutions):
    placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for start in range(length - len(mask) + 1)
    ]
    for substituted in itertools.combinations(range(length), substitutions):
        assert any(placement.isdisjoint(substituted) for placement in placements)


def test_finds_spans_of_modified_passages(spark, any_size):
    items = [generate_words(i, 30, language="q") for i in range(40)]
    texts = []
    expected = []
    for i, item in enumerate(items):
        substituted = (
            range(3, 27, 3 + i % 4)
            if i % 2
            else random.Random(i).sample(range(4, 26, 2), 5)
        )
        passage = ", ".join(
            "other" if position in substituted else word.upper()
            for position, word in enumerate(item)
        )
        prefix = f"é {' '.join(generate_words(i, 7 * i))} "
        texts.append(f"{prefix}{passage}! {' '.join(generate_words(-i, 80))}")
        expected.append(
            (i, i, len(prefix), len(prefix + passage), 30 - len(substituted), 30, 30)
        )
    texts += [
        " ".join(items[0][:11]),
        " ".join(items[0][11:22]),
        " ".join(reversed(items[1])),
    ]
    benchmark_df = table(
        spark, [(i, " ".join(item)) for i, item in enumerate(items)], BENCHMARK_SCHEMA
    )
    assert (
        sorted(find_overlaps(make_documents_df(spark, texts), benchmark_df).collect())
        == expected
    )


def test_handles_edge_case_rows_and_short_items(spark):
    question = "which planet has the most moons of all"
    items = [
        (1, question),
        (1, question),
        (None, "la la la"),
        (2, None),
        (3, ""),
        (4, "na " * 3000),
    ]
    contaminated_texts = [
        f"{'la ' * 400_000}{question}",
        question.replace("most", "fewest"),
        "na " * 20,
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(
            spark,
            EDGE_CASE_TEXTS + contaminated_texts,
            [None, 1, 1, 2, 3, 4, 5, None, 1, 6],
        )
    )
    clean_df = drop_contaminated(
        docs_df, add_conflicting_columns(table(spark, items, BENCHMARK_SCHEMA))
    )
    assert clean_df.collect() == docs_df.collect()[: len(EDGE_CASE_TEXTS)]


def test_empty_tables(spark):
    assert (
        mark_contamination(
            make_documents_df(spark, []),
            table(spark, [(1, "a b c d e f")], BENCHMARK_SCHEMA),
        ).count()
        == 0
    )
    (row,) = mark_contamination(
        make_documents_df(spark, ["a b c d e f"]), table(spark, [], BENCHMARK_SCHEMA)
    ).collect()
    assert not row.contaminated and row.n_overlaps == 0


def test_query_flags_documents_sharing_a_12_gram_with_benchmark(spark):
    def extract_ngrams(text: str | None) -> set[tuple]:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i : i + 12]) for i in range(len(words) - 11)}

    docs_pdf, benchmark_pdf = (
        pd.read_parquet(f"{get_dirty_data_folder()}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    benchmark_ngrams = set().union(*map(extract_ngrams, benchmark_pdf.text.fillna("")))
    expected = {
        i
        for i, text in zip(docs_pdf.doc_id, docs_pdf.text.fillna(""))
        if extract_ngrams(text) & benchmark_ngrams
    }
    marked_pdf = to_pandas(
        queries.benchmark_contamination(spark, get_dirty_data_folder())
    )
    assert (
        len(marked_pdf) == len(docs_pdf)
        and expected
        and set(marked_pdf.doc_id[marked_pdf.contaminated]) == expected
    )


def test_finds_all_item_spans_in_document_containing_entire_benchmark(spark, any_size):
    items = [
        " ".join(f"i{item:04}w{word:02}" for word in range(30)) for item in range(4_000)
    ]
    benchmark_df = table(spark, list(enumerate(items)), "item_id long, text string")
    overlaps_df = find_overlaps(
        make_documents_df(spark, [" ".join(items)]), benchmark_df
    ).select("item_id", "start", "end")
    stride = len(items[0]) + 1
    assert sorted(overlaps_df.collect()) == [
        (item, item * stride, (item + 1) * stride - 1) for item in range(len(items))
    ]
