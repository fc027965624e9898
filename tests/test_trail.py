"""Test that the stored event trail keeps only the timestamps needed for unit features, using synthetic interviews."""

from datetime import datetime, timedelta

from fieldaudit.plans import events as ev
from fieldaudit.plans.fieldwork import Fieldwork
from fieldaudit.plans.units import TIMING_FEATURES, build_unit_features
from fieldaudit.settings import Settings
from tests import made_up
from tests.support import assert_same_rows


def test_timestamps_are_kept_only_at_date_boundaries_or_clock_reversals(
    spark, tmp_path
):
    base_event = made_up.events()[1] | {"tz_offset": "00:00"}
    midnight = datetime(2024, 3, 5)
    minute_offsets = {
        "i1": [-30, -20, -10, -5, 5, 10, 20, -90, -80, -70],
        "i2": [2780, 2800, 2810, 2820],
    }
    rows = [
        base_event
        | {
            "interview__id": interview_id,
            "event_order": order,
            "timestamp_utc": midnight + timedelta(minutes=offset),
        }
        for interview_id in minute_offsets
        for order, offset in enumerate(minute_offsets[interview_id])
    ]
    settings = Settings([*TIMING_FEATURES, "days_from_start"])
    fieldwork = Fieldwork.from_raw(
        made_up.write_raw_tables(spark, tmp_path, rows), settings
    )
    items_df = fieldwork.items
    timestamped_rows = fieldwork.trail.dropna(
        "all", subset=["timestamp_utc", "timestamp_local"]
    ).collect()
    assert {
        minute_offsets[row.interview__id][row.event_order] for row in timestamped_rows
    } == {-30, -5, 5, 20, -90, -70, 2780, 2820}
    assert_same_rows(
        *(
            build_unit_features(trail_df, items_df, settings)
            for trail_df in (fieldwork.trail, ev.with_gaps(fieldwork.events))
        )
    )
