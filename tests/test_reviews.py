"""Test monitoring, the review queue and the backlog using synthetic risk scores and reviews."""

from datetime import date, datetime, timedelta

import pandas as pd
import pytest

from fieldaudit.jobs.backlog import Backlog
from fieldaudit.keys import UNIT
from fieldaudit.plans import monitoring, reviews
from tests import made_up
from tests.support import assert_same_rows, to_pandas

SUNDAY = datetime(2024, 3, 31, 23)


@pytest.fixture(scope="module")
def units(spark):
    """Return 61 units starting on the last Sunday of March and one on the following Monday."""
    start_times = [SUNDAY] * 61 + [SUNDAY + timedelta(hours=1)]
    rows = [
        (f"i{n:02}", "s", ["ana", "ben"][n % 2], float(n // 2), *[start_time] * 3)
        for n, start_time in enumerate(start_times)
    ]
    timestamp_fields = ", ".join(
        f"{name} timestamp_ntz"
        for name in ("started_local", "started_utc", "received_at")
    )
    return spark.createDataFrame(
        rows,
        f"{' string, '.join(UNIT)} string, unit_risk_score double, {timestamp_fields}",
    )


@pytest.fixture(scope="module")
def staff(spark):
    rows = [
        {
            "responsible": "ben",
            "team": "north",
            "warned_at": SUNDAY + timedelta(hours=1),
        },
        {"responsible": "Ana"},
    ]
    return made_up.make_raw_df(spark, "field_staff", rows)


def make_outcomes_df(spark, *rows):
    records = [
        {
            "review_id": review_id,
            "interview__id": interview_id,
            "reviewed_at": datetime(2024, 4, day),
            "is_fake": is_fake,
        }
        for review_id, interview_id, day, is_fake in rows
    ]
    return made_up.make_raw_df(spark, "review_outcomes", records)


def test_every_unit_counts_once_in_each_breakdown(units, staff):
    risk_summary = to_pandas(monitoring.risk_over_time(units, staff))
    for _, breakdown in risk_summary.groupby(["group_kind", "period_kind"]):
        assert (
            breakdown.n_units.sum() == 62
            and breakdown.n_units @ breakdown.mean_risk == pytest.approx(930)
        )
    assert set(risk_summary.group_name) == {"ana", "ben", "north", ""}
    assert set(risk_summary.period_start) == {
        date(2024, 3, 1),
        date(2024, 3, 25),
        date(2024, 4, 1),
    }


def test_unit_starting_at_warning_time_counts_as_after(units, staff):
    (effect,) = monitoring.warning_effect(units, staff).collect()
    assert (
        effect.n_before,
        effect.mean_risk_before,
        effect.n_after,
        effect.has_improved,
    ) == (30, 14.5, 1, False)


def test_queue_selects_top_10_percent_and_samples_5_percent_of_remainder(
    units, any_size
):
    queue = to_pandas(reviews.build_review_queue(units, units))
    assert_same_rows(reviews.build_review_queue(units.repartition(3), units), queue)
    batch = queue[queue.batch_size == 61].sort_values("risk_rank")
    assert batch.interview__id[:3].tolist() == ["i60", "i58", "i59"]
    assert batch.selection.value_counts().to_dict() == {
        "top_risk": 7,
        "random": 3,
        "none": 51,
    }
    assert (
        set(batch.selection[:7])
        == set(queue[queue.batch_size == 1].selection)
        == {"top_risk"}
    )


def test_backlog_merges_are_idempotent_and_order_independent(spark, tmp_path):
    selections = [
        ("a", "s", "top_risk"),
        ("a", "s", "none"),
        ("b", "s", "none"),
        ("c", "s", "none"),
        ("d", "s", "none"),
    ]
    queue = spark.createDataFrame(
        selections, "interview__id string, survey_name string, selection string"
    )
    newer_reviews = make_outcomes_df(
        spark,
        (2, "b", 9, True),
        (2, "b", 9, True),
        (3, "c", 3, None),
        (4, "x", 3, True),
        (5, None, 3, True),
    )
    backlog = Backlog(spark, tmp_path)
    backlog.merge_reviews(newer_reviews)
    backlog.merge_queue(queue)
    backlog.merge_reviews(
        make_outcomes_df(spark, (1, "b", 1, False)).unionByName(newer_reviews)
    )
    backlog.merge_queue(queue)
    assert sorted(row[1:] for row in backlog.entries().collect()) == [
        ("a", 0, None, None, True, "open"),
        ("b", 2, True, datetime(2024, 4, 9), False, "closed"),
        ("c", 1, None, datetime(2024, 4, 3), False, "open"),
        ("d", 0, None, None, False, "not_needed"),
    ]
    assert {row.review_id for row in backlog.unmatched_reviews().collect()} == {4, 5}
