"""Tests that token counts match the tokenizers library."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fieldaudit.llm import queries
from fieldaudit.llm.token_counts import MergeTable, count_tokens, read_merges
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, add_conflicting_columns
from tests.support import get_dirty_data_folder

TEXT_FRAGMENTS = [
    "a",
    "aa",
    "the",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\x1c",
    "\x85",
    "'s",
    "'LL",
    "0",
    "=",
    "é",
    "世",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def merges() -> MergeTable:
    return read_merges(queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def counts():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
def test_vectorized_bpe_counts_match_reference_tokenizer(merges, counts, texts):
    assert merges.count_texts(pa.array(texts)).to_pylist() == counts(texts)


def test_unicode_pretokenization_matches_reference_tokenizer(merges, counts):
    characters = [chr(code) for code in range(0x33500) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(f"{c}'s" for c in characters[start : start + 64])
        for start in range(0, len(characters), 64)
    ]
    assert merges.count_texts(pa.array(texts)).to_pylist() == counts(texts)


def test_query_counts_tokens_without_truncation(spark, counts):
    texts = (
        pq.read_table(f"{get_dirty_data_folder()}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        (len((text or "").encode()), n, n > 1024)
        for text, n in zip(texts, counts(texts))
    ]
    assert [
        row[1:]
        for row in sorted(
            queries.token_counts(spark, get_dirty_data_folder()).collect()
        )
    ] == expected


def test_handles_edge_case_rows_and_empty_tables(spark, merges, counts):
    ids = [None, *range(len(EDGE_CASE_TEXTS) - 2), 0]
    rows = count_tokens(
        add_conflicting_columns(make_documents_df(spark, EDGE_CASE_TEXTS, ids)), merges
    ).collect()
    assert [(row.doc_id, row.n_tokens) for row in rows] == list(
        zip(ids, counts(EDGE_CASE_TEXTS))
    )
    assert count_tokens(make_documents_df(spark, []), merges).collect() == []


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        read_merges("word_bpe_49k.json")
