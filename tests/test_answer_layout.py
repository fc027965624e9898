"""Tests for the shuffle layout of wide answer tables. The malformed answers are synthetic."""

from collections import Counter

import pandas as pd

from fieldaudit.plans.fieldwork import Fieldwork
from fieldaudit.sources.microdata import prepare_answers
from tests import made_up
from tests.support import measure_shuffle_bytes


def test_concatenating_cells_reduces_shuffle_size_and_preserves_answers(
    spark, tmp_path
):
    raw = made_up.write_raw_tables(
        spark, tmp_path, made_up.events("i1") + made_up.events("i2")
    )
    edge_cases = [None, "", "\x1f", "\x1b", "\x1bs", "a\x1be", "é😀", "1"]
    people = pd.read_parquet(tmp_path / "people.parquet")
    note_columns = {f"note.`{n}": edge_cases[n % len(edge_cases)] for n in range(64)}
    people.assign(**note_columns).astype("string").to_parquet(
        tmp_path / "people.parquet", index=False
    )
    fieldwork = Fieldwork.from_raw(raw)
    baseline_df = prepare_answers(raw.wide, fieldwork.questions)
    assert Counter(map(repr, fieldwork.answers.collect())) == Counter(
        map(repr, baseline_df.collect())
    )
    assert (
        measure_shuffle_bytes(fieldwork.answers)
        < measure_shuffle_bytes(baseline_df) * 0.6
    )
