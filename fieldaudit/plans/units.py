"""Interview-level features and the unit (interview, interviewer) tables they are joined to."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.functions import answers, clock
from fieldaudit.keys import INTERVIEW, INTERVIEWER, SURVEY, UNIT
from fieldaudit.operators import groups, ordered, staging
from fieldaudit.plans import events as ev
from fieldaudit.settings import Settings

# Gaps at least this long count as breaks and are excluded from working time.
BREAK_SECONDS = 1800
_DAY_SECONDS = 86_400

TIMING_FEATURES = (
    "total_duration",
    "total_elapse",
    "time_changed",
    "pause_count",
    "pause_duration",
    "pause_list",
)
_COUNT_FEATURES = ("number_answered", "number_unanswered")


def build_unit_table(events: DataFrame) -> DataFrame:
    """Return the distinct (interview, interviewer) units, excluding null or empty interviewer names."""
    return (
        _active_events_with_interviewer(events)
        .select(*UNIT, "survey_version")
        .distinct()
    )


def build_interviewer_table(events: DataFrame) -> DataFrame:
    """Return the unit count and first and last local activity time per survey and named interviewer."""
    return (
        _active_events_with_interviewer(events)
        .groupBy(*INTERVIEWER)
        .agg(
            F.count_distinct("interview__id").alias("n_units"),
            F.min("timestamp_local").alias("first_active"),
            F.max("timestamp_local").alias("last_active"),
        )
    )


def interview_timing(gaps: DataFrame) -> DataFrame:
    """Aggregate active events into each interview's start time, durations in seconds, clock changes and pauses."""
    local_ts = F.col("timestamp_local")
    duration = ev.duration()
    is_pause = ev.is_event_type(*ev.PAUSE_ENDS)
    is_working_time = ~ev.is_event_type(ev.CREATED) & (
        duration < clock.span(BREAK_SECONDS)
    )
    aggregations = {
        "started_local": F.min_by(local_ts, "event_order"),
        "started_utc": F.min_by("timestamp_utc", "event_order"),
        "active_event_count": F.count(F.lit(1)),
        "total_duration": clock.sum_interval_seconds(F.when(is_working_time, duration)),
        "total_elapse": clock.interval_to_seconds(F.max(local_ts) - F.min(local_ts)),
        "time_changed": clock.sum_interval_seconds(
            F.when(ev.is_clock_change(), F.col("gap"))
        ),
        "clock_changes": F.count_if(ev.is_clock_change()),
        "pause_count": F.count_if(is_pause),
        "pause_duration": clock.sum_interval_seconds(F.when(is_pause, duration)),
        "pause_list": _collect_in_event_order(
            F.when(is_pause, clock.interval_to_seconds(duration))
        ),
    }
    return gaps.groupBy(*INTERVIEW).agg(*staging.alias_columns(**aggregations))


def days_from_start(active_events: DataFrame) -> DataFrame:
    """Return each interview's minimum whole-day offset between an active event and the survey's first answer."""
    local_ts = F.col("timestamp_local")
    # Day offsets within a date differ by at most one, so only its first and last timestamps are needed.
    daily_bounds = active_events.groupBy(
        *INTERVIEW, local_ts.cast("date").alias("_date")
    ).agg(
        F.min(local_ts).alias("_first"),
        F.max(local_ts).alias("_last"),
        F.min(F.when(ev.is_event_type(ev.ANSWER_SET), local_ts)).alias("_first_answer"),
    )

    def day_offset(end_column: str) -> Column:
        return F.abs(
            F.floor(
                clock.interval_to_seconds(F.col(end_column) - F.col("_start"))
                / _DAY_SECONDS
            )
        )

    return (
        groups.with_aggregates(
            *groups.checkpoint_and_size_groups(daily_bounds, SURVEY),
            _start=F.min("_first_answer"),
        )
        .groupBy(*INTERVIEW)
        .agg(
            F.min(F.least(day_offset("_first"), day_offset("_last")))
            .cast("int")
            .alias("days_from_start")
        )
    )


def translation_positions(events: DataFrame) -> DataFrame:
    """Return the relative position of each language switch among its interview's answer and switch events."""
    answers_and_switches = events.where(
        ev.is_event_type(ev.ANSWER_SET, ev.TRANSLATION_SWITCHED)
    )
    numbered_events = ordered.with_running_total(
        answers_and_switches,
        INTERVIEW,
        ["event_order"],
        F.lit(1),
        running="_number",
        total="n_events",
    )
    position = F.when(
        ev.is_event_type(ev.TRANSLATION_SWITCHED), F.col("_number") / F.col("n_events")
    )
    return numbered_events.groupBy(*INTERVIEW, "n_events").agg(
        _collect_in_event_order(position).alias("positions")
    )


def answer_counts(items: DataFrame) -> DataFrame:
    """Count answered and unanswered items per interview, excluding computed variables."""
    non_computed_items = items.where(~F.col("node_type").eqNullSafe(answers.COMPUTED))
    return non_computed_items.groupBy(*INTERVIEW).agg(
        F.count_if(~F.col("is_unanswered")).alias("number_answered"),
        F.count_if("is_unanswered").alias("number_unanswered"),
    )


def build_unit_features(
    events: DataFrame, items: DataFrame | None, settings: Settings
) -> DataFrame:
    """Return one row per unit with the enabled features, plus start times if any timing feature is enabled.

    ``items`` is required only for answer counts and pauses per answer.
    """
    # Pauses are scored relative to the elapsed time and to the number of answers.
    settings = settings.switch(
        total_elapse=settings.uses("total_elapse", "pause_duration"),
        number_answered=settings.uses("number_answered", "pause_count"),
    )
    active_events = events.where(ev.is_active())
    units = build_unit_table(events)
    if timing_features := list(filter(settings.uses, TIMING_FEATURES)):
        timing = interview_timing(active_events).select(
            *INTERVIEW, "started_local", "started_utc", *timing_features
        )
        units = staging.join_large(units, timing, INTERVIEW, "left")
    if settings.uses("days_from_start"):
        units = staging.join_large(
            units, days_from_start(active_events), INTERVIEW, "left"
        )
    if settings.uses("translation_positions"):
        language_switches = translation_positions(events).selectExpr(
            *INTERVIEW, "positions AS translation_positions"
        )
        units = staging.join_large(units, language_switches, INTERVIEW, "left")
    if count_features := list(filter(settings.uses, _COUNT_FEATURES)):
        counts = answer_counts(items).select(*INTERVIEW, *count_features)
        units = staging.join_large(units, counts, INTERVIEW, "left").fillna(
            0, count_features
        )
    return units


def build_fact_sheets(events: DataFrame) -> DataFrame:
    """Build a per-unit interview summary for back-checks from prepared events with cutoff flags."""
    is_interviewing = F.col("is_interviewing")
    local_ts = F.col("timestamp_local")
    columns = [
        *UNIT,
        "survey_version",
        "event_order",
        "event",
        "question_scope",
        "timestamp_utc",
        local_ts,
        "gap",
    ]
    columns += [is_interviewing, "is_cut_off", *ordered.slice_columns(events)]
    staged = staging.stage_table(ev.with_gaps(events).select(*columns), "trail")
    is_active = is_interviewing & ev.is_active()
    is_answer = ev.is_event_type(ev.ANSWER_SET)
    aggregations = {
        "started_at": F.min_by(local_ts, F.when(is_active, F.col("event_order"))),
        "ended_at": F.max_by(local_ts, F.when(is_active, F.col("event_order"))),
        "active_days": F.count_distinct(F.when(is_active, local_ts.cast("date"))),
        "cut_off_event": F.max(F.when(F.col("is_cut_off"), F.col("event"))),
        "is_completed": F.bool_or(is_interviewing & ev.is_event_type(ev.COMPLETED)),
        "answers_before": F.count_if(is_answer & is_interviewing),
        "answers_after": F.count_if(is_answer & ~is_interviewing),
    }
    units = build_unit_features(
        staged.where(is_interviewing),
        None,
        Settings(["pause_list", "translation_positions"]),
    )
    return staging.join_large(
        units,
        staged.groupBy(*INTERVIEW).agg(*staging.alias_columns(**aggregations)),
        INTERVIEW,
    )


def _active_events_with_interviewer(events: DataFrame) -> DataFrame:
    return events.where(ev.is_active() & (F.col("responsible") != ""))


def _collect_in_event_order(value: Column) -> Column:
    """Aggregate non-null values into an array sorted by ascending ``event_order``."""
    entry = F.when(value.isNotNull(), F.struct("event_order", value.alias("value")))
    return F.sort_array(F.collect_list(entry))["value"]
