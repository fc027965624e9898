"""Tests for bundling raw events before a shuffle. The interviews and malformed strings are synthetic."""

from collections import Counter

from fieldaudit.plans import events as ev
from fieldaudit.plans.fieldwork import Fieldwork
from tests import made_up
from tests.support import configured, measure_shuffle_bytes


def make_answer_set_events(count: int, interviews: int) -> list[dict]:
    template = made_up.events()[0] | {
        "event": "AnswerSet",
        "role": 1,
        "parameters": "rooms||3||",
    }
    return [
        template | {"interview__id": f"{n % interviews:032x}", "event_order": n}
        for n in range(count)
    ]


def test_bundling_events_by_interview_reduces_shuffle_size(spark, tmp_path):
    raw = made_up.write_raw_tables(
        spark, tmp_path, make_answer_set_events(600, interviews=6)
    )
    unbundled_df = raw.paradata.repartition(2, "interview__id")
    assert (
        measure_shuffle_bytes(Fieldwork.from_raw(raw).events)
        < measure_shuffle_bytes(unbundled_df) / 3
    )


def test_bundled_shuffle_preserves_nulls_and_control_characters(spark):
    edge_cases = [
        None,
        "",
        "\x1f",
        "\x1b",
        "\x1bs",
        "\x1be\x1f\x1f",
        "a\x1fb\x1b",
        "\x00é😀\n",
        "",
    ]
    rows = make_answer_set_events(90, interviews=2)
    for n, row in enumerate(rows):
        row |= {
            "parameters": edge_cases[n % len(edge_cases)],
            "responsible": [None, "", "ana"][n // 30],
        }
        row |= {"timestamp_utc": None} if n % 7 == 0 else {}
    df = made_up.make_raw_df(spark, "paradata", rows).coalesce(1)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 29}):
        assert Counter(
            ev.interviewing_events(df.union(df), bundled=True).collect()
        ) == Counter(df.collect())
