"""Incrementally updated tables for last answers, interview timing and answer counts per half hour."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.functions import clock
from fieldaudit.keys import INTERVIEW, INTERVIEWER
from fieldaudit.operators.staging import (
    checkpoint_with_metrics,
    join_large,
    prepare_lookup,
)
from fieldaudit.plans import events as ev
from fieldaudit.plans.units import interview_timing
from fieldaudit.sources.store import (
    LOAD_ID_COLUMN,
    Store,
    TableSpec,
    get_latest_records,
)
from fieldaudit.streaming.event_log import ARRIVALS

_HALF_HOUR_KEY = [*INTERVIEWER, "half_hour_start"]


@dataclass(frozen=True)
class PerInterviewTable:
    """A live table derived from each interview's prepared interviewing events.

    A late event can split a time gap, and a late cut-off can invalidate any number of answers. A changed
    interview is therefore recomputed with the batch logic, and the result replaces all its previous rows.
    """

    table: TableSpec
    derive: Callable[[DataFrame], DataFrame]

    def update(
        self,
        store: Store,
        load_id: int,
        existing_events: DataFrame,
        new_events: DataFrame,
    ) -> None:
        """Recompute and write the rows of the changed interviews."""
        events = ev.interviewing_events(new_events.unionByName(existing_events))
        changed_interviews = store.read(ARRIVALS, [load_id]).drop(LOAD_ID_COLUMN)
        store.write(
            self.table,
            load_id,
            self.derive(join_large(events, changed_interviews, INTERVIEW)),
        )

    def merge(
        self, store: Store, load_id: int, replaced_load_ids: Sequence[int]
    ) -> None:
        """Compact the given loads, keeping the latest rows for each interview."""
        store.write_sorted(self.table, load_id, self.read(store, replaced_load_ids))

    def read(self, store: Store, load_ids: Sequence[int] | None = None) -> DataFrame:
        """Return each interview's rows, if any, from the load that last changed it."""
        load_ids = list(store.loads() if load_ids is None else load_ids)
        # Rows in the latest load can't have been superseded, so they skip the join.
        is_latest_load = F.col(LOAD_ID_COLUMN) == max(load_ids, default=0)
        latest_loads = (
            store.read(ARRIVALS, load_ids)
            .groupBy(*INTERVIEW)
            .agg(F.max(LOAD_ID_COLUMN).alias(LOAD_ID_COLUMN))
        )
        df = store.read(self.table, load_ids).dropna(subset=INTERVIEW)
        older_rows = df.where(~is_latest_load).join(
            prepare_lookup(latest_loads.where(~is_latest_load)),
            [*INTERVIEW, LOAD_ID_COLUMN],
            "left_semi",
        )
        return df.where(is_latest_load).unionByName(older_rows).drop(LOAD_ID_COLUMN)


@dataclass(frozen=True)
class HalfHourCountsTable:
    """Answer and interview counts per interviewer and local half hour, including events after the cut-off."""

    table: TableSpec

    def update(
        self,
        store: Store,
        load_id: int,
        existing_events: DataFrame,
        new_events: DataFrame,
    ) -> None:
        """Upsert the counts of half-hour buckets with new answers, however late those answers arrive."""
        is_new = F.col("is_fresh")
        events = new_events.withColumn("is_fresh", F.lit(True)).unionByName(
            existing_events.withColumn("is_fresh", F.lit(False))
        )
        increments, metrics = checkpoint_with_metrics(
            _bucket_answers_by_half_hour(events)
            .groupBy(*_HALF_HOUR_KEY, "interview__id")
            .agg(
                F.count_if(is_new).alias("_answers"),
                F.bool_and(is_new).alias("_is_first"),
            )
            .where(F.col("_answers") > 0)
            .groupBy(*_HALF_HOUR_KEY)
            .agg(
                F.sum("_answers").alias("_answers"),
                F.count_if("_is_first").alias("_interviews"),
            )
            .withColumn("day", _day_number()),
            first_day=F.min("day"),
            last_day=F.max("day"),
        )
        totals = {
            "n_answers": F.col("_answers") + F.coalesce("n_answers", F.lit(0)),
            "n_interviews": F.col("_interviews") + F.coalesce("n_interviews", F.lit(0)),
        }
        stored_counts = store.read(self.table).where(
            F.col("day").between(metrics["first_day"], metrics["last_day"])
        )
        affected_counts = stored_counts.drop("day").join(
            prepare_lookup(increments), _HALF_HOUR_KEY, "left_semi"
        )
        joined = join_large(
            increments,
            get_latest_records(affected_counts, _HALF_HOUR_KEY),
            _HALF_HOUR_KEY,
            "left",
        )
        store.write(self.table, load_id, joined.withColumns(totals))

    def merge(
        self, store: Store, load_id: int, replaced_load_ids: Sequence[int]
    ) -> None:
        """Compact the given loads, keeping the latest counts for each interviewer and half hour."""
        store.write_sorted(
            self.table,
            load_id,
            get_latest_records(
                store.read(self.table, replaced_load_ids), _HALF_HOUR_KEY
            ),
        )

    def read(self, store: Store) -> DataFrame:
        """Return the current counts."""
        return get_latest_records(store.read(self.table), _HALF_HOUR_KEY).drop(
            LOAD_ID_COLUMN, "day"
        )


def _day_number() -> Column:
    """Return the bucket's date in epoch days, since ``timestamp_ntz`` filters aren't pushed down to Parquet."""
    return F.unix_date(F.col("half_hour_start").cast("date"))


def _bucket_answers_by_half_hour(events: DataFrame) -> DataFrame:
    if "timestamp_local" in events.columns:
        local_time = F.col("timestamp_local")
    else:
        local_time = clock.to_local_time(F.col("timestamp_utc"), F.col("tz_offset"))
    is_interviewer = (F.col("role") == ev.INTERVIEWER_ROLE) & (
        F.col("responsible") != ""
    )
    answers = events.where(ev.is_event_type(ev.ANSWER_SET) & is_interviewer)
    return answers.withColumn("half_hour_start", clock.half_hour_start(local_time))


LAST_ANSWERS = PerInterviewTable(
    TableSpec(
        "last_answers",
        "survey_name string, interview__id string, variable_name string, roster_level string,"
        " event_order bigint, responsible string, answer string, answer_hour double",
        searched_by=["interview__id"],
    ),
    ev.last_answers,
)
INTERVIEW_TIMING = PerInterviewTable(
    TableSpec(
        "interview_timing",
        "survey_name string, interview__id string, total_duration double, total_elapse double,"
        " time_changed double, clock_changes bigint, pause_count bigint, pause_duration double",
        searched_by=["interview__id"],
    ),
    lambda events: interview_timing(ev.active_gaps(events)),
)
ANSWER_ACTIVITY = HalfHourCountsTable(
    TableSpec(
        "answer_activity",
        "survey_name string, responsible string, half_hour_start timestamp_ntz, n_answers bigint,"
        " n_interviews bigint, day int",
        searched_by=["day", "responsible"],
    )
)
ALL_LIVE_TABLES = (LAST_ANSWERS, INTERVIEW_TIMING, ANSWER_ACTIVITY)
