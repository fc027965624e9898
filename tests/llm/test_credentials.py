"""Tests for secret scanning. All credentials here are randomly generated and grant no access."""

import hashlib
import random
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldaudit.llm import queries, ragged
from fieldaudit.llm.automata import Automaton
from tests.llm.corpus import make_documents_df, table

HEX = "0123456789abcdef"
UPPER = string.ascii_uppercase + string.digits


def random_string(seed: int, alphabet: str, length: int) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def find_spans_by_regex(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text or "", re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span())
        for m in re.finditer("[0-9a-f]+", text or "")
        if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_state_merging_preserves_prefix_and_collapses_body_into_loop():
    automaton = Automaton.infer(
        f"xq-{random_string(seed, HEX, 30)}" for seed in range(200)
    )
    assert len(automaton.next_states) <= 5
    assert np.exp(automaton.log_probabilities).sum(axis=1) == pytest.approx(1)
    held_out = pa.array(
        [
            f"xq-{random_string(-1, HEX, 30)}",
            f"ab-{random_string(-1, HEX, 30)}",
            f"xq-{random_string(-1, UPPER, 30)}",
        ]
    )
    match_score, *mismatch_scores = automaton.log_likelihoods(
        *ragged.from_bytes(held_out)
    )
    assert (
        match_score == pytest.approx(-30 * np.log(16), rel=0.08)
        and max(mismatch_scores) < match_score - 50
    )
