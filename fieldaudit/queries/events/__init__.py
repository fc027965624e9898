"""Queries on interviewer actions, their order and their timing, based only on the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldaudit.functions.clock import interval_to_seconds
from fieldaudit.keys import INTERVIEW, INTERVIEWER
from fieldaudit.operators import groups, staging
from fieldaudit.plans import events as ev
from fieldaudit.plans import items, units
from fieldaudit.queries import inputs
from fieldaudit.queries.inputs import EVENT_KEYS, INTERVIEW_KEYS, ITEM_KEYS, UNIT_KEYS
from fieldaudit.settings import Consent
from fieldaudit.sources.tables import RawTables

CONSENT = Consent(variable="consent", answer="1")


def interviewing_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return interviewer events that precede the first supervisor or headquarters action."""
    return ev.interviewing_events(RawTables(spark, folder).paradata).select(
        *EVENT_KEYS,
        "survey_version",
        "event",
        "responsible",
        "timestamp_utc",
        "parameters",
    )


def consent_filter(
    spark: SparkSession, folder: str, consent: Consent = CONSENT
) -> DataFrame:
    """Filter interviewing events to interviews in which the respondent consented."""
    return ev.filter_by_consent(inputs.events(spark, folder), consent).select(
        *EVENT_KEYS, "event", "responsible"
    )


def active_event_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gap in seconds before each active event and flag backward clock changes."""
    return ev.active_gaps(inputs.events(spark, folder)).select(
        *EVENT_KEYS,
        "event",
        "variable_name",
        "roster_level",
        "timestamp_local",
        interval_to_seconds(F.col("gap")).alias("gap_seconds"),
        interval_to_seconds(ev.duration()).alias("duration_seconds"),
        ev.is_clock_change().alias("is_clock_change"),
    )


def last_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest interviewer answer for each item, with its local half-hour bucket."""
    latest_answers = ev.last_answers(inputs.events(spark, folder, ev.ANSWER_SET))
    return latest_answers.select(
        *ITEM_KEYS, "event_order", "responsible", "answer", "answer_hour"
    )


def answer_sequence_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predecessor of each item's latest answer and the jump in question order between the two."""
    latest_answers = ev.last_answers(inputs.events(spark, folder, ev.ANSWER_SET))
    return ev.with_sequence_jumps(
        latest_answers, "variable_name", "answer", "roster_level"
    ).selectExpr(
        *ITEM_KEYS,
        "previous.variable_name AS previous_variable",
        "coalesce(previous.answer, '') AS previous_answer",
        "coalesce(previous.roster_level, '') AS previous_roster",
        "sequence_jump",
    )


def answer_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count how many times each item's answer was set and how many times it changed."""
    answers = ev.with_revision_flags(
        inputs.events(spark, folder, ev.ANSWER_SET).where(ev.is_answer())
    )
    return _aggregate_per_item(answers, "times_set", "answer_changed")


def answer_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Count removed answers per interviewer, interview and question."""
    removals = items.count_answer_removals(
        inputs.events(spark, folder, ev.ANSWER_REMOVED)
    )
    return removals.select(*UNIT_KEYS, "variable_name", "answer_removed")


def item_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the answer and comment durations of each item, in seconds."""
    return _aggregate_per_item(
        ev.active_gaps(inputs.events(spark, folder)),
        "answer_duration",
        "comment_duration",
    )


def item_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the comment count and total comment length for each item with comments."""
    comments = inputs.events(spark, folder, ev.COMMENT_SET)
    return _aggregate_per_item(comments, "comment_count", "comment_length")


def interview_timing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each interview's working time, elapsed time, backward clock changes and day of fieldwork."""
    gaps = ev.active_gaps(inputs.events(spark, folder))
    gaps = staging.stage_table(
        gaps.select(*EVENT_KEYS, "event", "timestamp_utc", "timestamp_local", "gap"),
        "gaps",
    )
    timing = staging.join_large(
        units.interview_timing(gaps), units.days_from_start(gaps), INTERVIEW
    )
    return timing.select(
        *INTERVIEW_KEYS,
        "total_duration",
        "total_elapse",
        "time_changed",
        "days_from_start",
    )


def interview_pauses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each interview's pause count and its total and individual pause durations."""
    timing = units.interview_timing(ev.active_gaps(inputs.events(spark, folder)))
    return timing.select(
        *INTERVIEW_KEYS,
        "active_event_count",
        "pause_count",
        "pause_duration",
        "pause_list",
    )


def translation_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative positions of language switches within each interview."""
    events = ev.interviewing_events(RawTables(spark, folder).paradata)
    return units.translation_positions(events).select(
        *INTERVIEW_KEYS, "n_events", "positions"
    )


def unit_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the units to score, each with its interviewer's unit count."""
    units_df, grouping = groups.checkpoint_and_size_groups(
        units.build_unit_table(inputs.events(spark, folder)), INTERVIEWER
    )
    units_with_counts = groups.with_group_size(units_df, grouping, "interviewer_units")
    return units_with_counts.select(*UNIT_KEYS, "survey_version", "interviewer_units")


def interviewer_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return each survey's interviewers with their unit count and first and last activity time."""
    return units.build_interviewer_table(inputs.events(spark, folder))


def _aggregate_per_item(events: DataFrame, *measures: str) -> DataFrame:
    return items.aggregate_item_events(events, measures).select(*ITEM_KEYS, *measures)
