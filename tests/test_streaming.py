"""Test streaming restarts with late, duplicate and out-of-order data."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fieldaudit.plans.monitoring import daily_arrival_counts
from fieldaudit.streaming import live_tables
from fieldaudit.streaming.event_log import ARRIVALS, EventLog, read_event_stream
from fieldaudit.streaming.export_inbox import ExportIngestor
from tests import made_up
from tests.support import assert_same_rows


class FailingLiveTable:
    """Live table stub that fails the batch after the other tables have written their rows."""

    def update(self, *_) -> None:
        raise InterruptedError

    merge = update


def test_live_tables_handle_late_events_across_restarts(spark, tmp_path):
    events = made_up.events()
    excluded_events = made_up.events("doomed")
    questions = made_up.write_raw_tables(spark, tmp_path / "raw", events).questions()
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()

    def ingest_batch(rows, tables=live_tables.ALL_LIVE_TABLES) -> EventLog:
        pq.write_table(
            made_up.table("paradata", rows),
            input_dir / f"{len(os.listdir(input_dir))}.parquet",
        )
        log = EventLog(spark, tmp_path / "log", questions, tables)
        log.start(
            read_event_stream(spark, str(input_dir), files_per_batch=1)
        ).awaitTermination()
        return log

    def get_latest_answers(log: EventLog) -> dict:
        rows = live_tables.LAST_ANSWERS.read(log).collect()
        return {(row.interview__id, row.variable_name): row.answer for row in rows}

    log = ingest_batch([events[14], events[2], events[2], excluded_events[1]])
    assert get_latest_answers(log) == {
        ("i1", "note"): "late",
        ("i1", "income"): "1200.5",
        ("doomed", "consent"): "1",
    }

    with pytest.raises(StreamingQueryException):
        ingest_batch(
            [*events[:14], excluded_events[0] | {"event": "OpenedByHQ"}],
            [*live_tables.ALL_LIVE_TABLES, FailingLiveTable()],
        )
    assert log.events().count() == 3 and len(get_latest_answers(log)) == 3

    log = ingest_batch(events)
    expected_answers = {
        "consent": "1",
        "income": "1250.29",
        "assets": "1, -4",
        "age": "34",
        "water": "2",
    }
    assert get_latest_answers(log) == {
        ("i1", name): answer for name, answer in expected_answers.items()
    }
    assert live_tables.INTERVIEW_TIMING.read(log).collect() == [
        ("pilot", "i1", 165, 3020, -600, 1, 1, 2880)
    ]
    activity = {
        f"{row.half_hour_start:%H:%M}": row[3:]
        for row in live_tables.ANSWER_ACTIVITY.read(log).collect()
    }
    assert activity == {"10:00": (6, 2), "10:30": (3, 1), "13:00": (1, 1)}
    assert [row[3:] for row in daily_arrival_counts(log.events()).collect()] == [
        (17, 2, 0, 0)
    ]


def test_file_a_month_older_than_latest_is_ingested_exactly_once(spark, tmp_path):
    log = EventLog(spark, tmp_path / "log")
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    for name, day in (("recent", 40), ("copied", 9)):
        pq.write_table(
            made_up.table("paradata", made_up.events(name)),
            input_dir / f"{name}.parquet",
        )
        os.utime(input_dir / f"{name}.parquet", (0, 1_714_521_600 + 86_400 * day))
        log.start(read_event_stream(spark, str(input_dir))).awaitTermination()
    assert log.events().count() == 30


def test_compaction_bounds_file_count_and_tolerates_interruption(spark, tmp_path):
    events = made_up.events()
    questions = made_up.write_raw_tables(spark, tmp_path / "raw", events).questions()
    single_batch_log = EventLog(
        spark, tmp_path / "once", questions, live_tables.ALL_LIVE_TABLES
    )
    single_batch_log.absorb(made_up.make_raw_df(spark, "paradata", events))

    log = EventLog(
        spark, tmp_path / "log", questions, live_tables.ALL_LIVE_TABLES, fan_in=2
    )
    file_counts = []
    for batch in range(4):
        log.absorb(made_up.make_raw_df(spark, "paradata", events[batch::4]))
        file_counts.append(
            len(log.read(ARRIVALS).inputFiles()) + len(log.events().inputFiles())
        )
    assert file_counts[3] == file_counts[0] < file_counts[2] and len(log.loads()) == 1

    for _ in range(2):
        EventLog(spark, log.path, questions, live_tables.ALL_LIVE_TABLES).absorb(
            made_up.make_raw_df(spark, "paradata", events[:1])
        )
    with pytest.raises(InterruptedError):
        EventLog(spark, log.path, questions, [FailingLiveTable()], fan_in=2).compact()
    assert_same_rows(log.events(), single_batch_log.events())
    for table in live_tables.ALL_LIVE_TABLES:
        assert_same_rows(table.read(log), table.read(single_batch_log))


def test_only_newer_archives_replace_a_version(spark, tmp_path):
    survey_dir = tmp_path / "exports" / "marché 1"
    survey_dir.mkdir(parents=True)

    def ingest_archive(name: str, content: bytes, mtime_offset_hours: int) -> tuple:
        (survey_dir / name).write_bytes(content)
        os.utime(survey_dir / name, (0, 1_714_521_600 + 3600 * mtime_offset_hours))
        ingestor = ExportIngestor(spark, tmp_path / "store")
        ingestor.follow(str(survey_dir.parent)).awaitTermination()
        (version,) = ingestor.versions().collect()
        assert version.survey_name == survey_dir.name
        assert len(ingestor.newest_archives().inputFiles()) == 1
        return version.status, ingestor.tables().events.count()

    assert ingest_archive(
        "hh_1_Paradata_All.zip", made_up.make_event_archive("i1", "i2"), 5
    ) == ("incomplete", 0)
    assert ingest_archive(
        "hh_1_Tabular_All.zip", made_up.make_answer_archive("i1", "i2"), -24 * 31
    ) == ("loaded", 30)
    assert ingest_archive(
        "hh_1_Paradata_Approved.zip", made_up.make_event_archive("i1"), 1
    ) == ("loaded", 30)
    assert ingest_archive(
        "hh_1_Paradata_All.zip", made_up.make_event_archive("i1", "i2", "i3"), 6
    ) == ("loaded", 45)
    assert ingest_archive("hh_1_STATA_All.zip", b"damaged on purpose", 9) == (
        "unreadable",
        0,
    )
