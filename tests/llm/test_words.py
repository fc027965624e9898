"""Tests for the word tokenizer against a regex reference implementation."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldaudit.llm.words import split_at_punctuation, split_at_whitespace, text_chunks
from tests.llm.corpus import tokenize_words


@settings(deadline=None)
@given(
    st.lists(st.text("aAbé😀\x00\x1c \t\n\x0b", max_size=40), min_size=1), st.booleans()
)
def test_hashes_match_iff_words_match(texts, use_large_string):
    words = split_at_whitespace(
        pa.array(["cut off", *texts], "large_string" if use_large_string else "string")[
            1:
        ]
    )
    expected = [word for text in texts for word in tokenize_words(text)]
    assert np.diff(words.bounds).tolist() == [
        len(tokenize_words(text)) for text in texts
    ]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    spans = zip(text_indices, *words.spans(np.arange(len(expected))))
    assert [
        tokenize_words(texts[text_index][start:end]) for text_index, start, end in spans
    ] == [[word] for word in expected]


def test_split_at_punctuation_ignores_unicode_case_and_punctuation():
    words = split_at_punctuation(
        pa.array(["«ÉTÉ»—“Straße”, l'eau。", "été straße l eau"])
    )
    assert words.hashes[:4].tolist() == words.hashes[4:].tolist()
    assert [offsets.tolist() for offsets in words.spans(np.arange(2))] == [
        [1, 7],
        [4, 13],
    ]


def test_chunking_does_not_split_texts():
    texts = pa.array(["ab", "cd", "much longer", "", "e"])
    assert list(text_chunks(texts, 4)) == [slice(0, 2), slice(2, 3), slice(3, 5)]
