"""Tests for micro-batches with too many interviews to broadcast. The interviews are synthetic."""

from fieldaudit.operators import staging
from fieldaudit.sources.prepared import EVENTS
from fieldaudit.streaming import live_tables
from fieldaudit.streaming.event_log import EventLog
from tests import made_up
from tests.support import assert_same_rows, configured, get_shuffle_partitionings


def test_large_batch_shuffles_events_once_and_preserves_other_interviews(
    spark, tmp_path, written
):
    i1_events = made_up.events("i1")
    i2_events = made_up.events("i2")
    questions = made_up.write_raw_tables(
        spark, tmp_path / "raw", i1_events + i2_events
    ).questions()
    log, single_batch_log = (
        EventLog(spark, str(tmp_path / name), questions, live_tables.ALL_LIVE_TABLES)
        for name in ("log", "once")
    )
    single_batch_log.absorb(
        made_up.make_raw_df(spark, "paradata", i1_events + i2_events)
    )
    with configured(spark, {staging.BROADCAST_ROWS: 0}):
        for batch in (i1_events + i2_events[:6], i2_events[3:] * 2):
            log.absorb(made_up.make_raw_df(spark, "paradata", batch))
        for table in live_tables.ALL_LIVE_TABLES:
            assert_same_rows(table.read(log), table.read(single_batch_log))
    assert log.events().count() == 30
    assert (
        len(get_shuffle_partitionings(written[f"{log.path}/{EVENTS.name}/load=2"])) == 1
    )
    assert {
        row.interview__id
        for row in log.read(live_tables.LAST_ANSWERS.table, [2]).collect()
    } == {"i2"}


def test_live_tables_receive_stored_events_prefiltered_by_batch_interviews(
    spark, tmp_path
):
    received_ids = []

    class LiveTableSpy:
        def update(self, store, load_id, stored_events, new_events) -> None:
            received_ids.append({row.interview__id for row in stored_events.collect()})

    log = EventLog(spark, str(tmp_path), live_tables=[LiveTableSpy()])
    with configured(spark, {staging.BROADCAST_ROWS: 20}):
        for event_index, num_interviews in enumerate((300, 30)):
            batch = [
                made_up.events(f"i{i}")[event_index] for i in range(num_interviews)
            ]
            log.absorb(made_up.make_raw_df(spark, "paradata", batch))
    assert received_ids[1] >= {f"i{i}" for i in range(30)} and len(received_ids[1]) < 40


def test_batch_is_deduplicated_against_bitmaps_of_stored_events(
    spark, tmp_path, monkeypatch
):
    log = EventLog(spark, str(tmp_path))
    event = made_up.events()[1]
    shuffled_counts = []
    into_ranges = staging.into_ranges
    monkeypatch.setattr(
        staging,
        "into_ranges",
        lambda df, key: shuffled_counts.append(df.count()) or into_ranges(df, key),
    )
    first_orders = [*range(1, 128, 2), -1, 2**63 - 1]
    second_orders = [0, 0, 62, 63, 63, 64, 127, 128, -1, -64, -65, 2**63 - 1, -(2**63)]
    for orders in (first_orders, second_orders):
        log.absorb(
            made_up.make_raw_df(
                spark, "paradata", [event | {"event_order": order} for order in orders]
            )
        )
    assert sorted(row.event_order for row in log.events().collect()) == sorted(
        {*first_orders, *second_orders}
    )
    assert shuffled_counts == [len(first_orders), len(second_orders) + 4]
