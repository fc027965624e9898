"""Tests for the column order of events during a shuffle. The interviews are synthetic."""

from fieldaudit.plans import events as ev
from fieldaudit.streaming.event_log import RAW_EVENTS, EventLog
from tests import made_up
from tests.support import get_shuffled_columns

VARYING_COLUMNS = ["event", "parameters", "event_order", "timestamp_utc"]


def test_varying_columns_are_last_in_shuffle_and_column_order_is_restored(
    spark, tmp_path
):
    paradata = made_up.write_raw_tables(spark, tmp_path, made_up.events()).paradata
    events = ev.interviewing_events(paradata)
    (columns,) = get_shuffled_columns(events)
    assert columns[-4:] == VARYING_COLUMNS
    assert events.columns == paradata.columns


def test_micro_batch_uses_the_same_shuffle_layout(spark, tmp_path, written):
    log = EventLog(spark, str(tmp_path))
    log.absorb(made_up.make_raw_df(spark, "paradata", made_up.events()))
    (columns,) = get_shuffled_columns(written[f"{log.path}/{RAW_EVENTS.name}/load=1"])
    assert columns[-4:] == VARYING_COLUMNS
    assert log.events().count() == 15
