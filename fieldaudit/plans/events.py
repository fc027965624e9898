"""Process each interview's events in ``event_order``, because device clocks are unreliable.

All steps here share one shuffle by interview. If an interview is too large for one task or has too
many duplicate rows, events are deduplicated before the shuffle and the interview is split into slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldaudit.functions import clock
from fieldaudit.functions.answers import is_alteration
from fieldaudit.keys import HASHED_ITEM, INTERVIEW, with_item_hash
from fieldaudit.operators import bundles, ordered, staging
from fieldaudit.settings import Consent
from fieldaudit.sources.paradata import reorder_columns_for_shuffle
from fieldaudit.sources.questionnaire import INTERVIEWER_SCOPE

INTERVIEWER_ROLE = 1

# Event names.
CREATED = "InterviewCreated"
ANSWER_SET = "AnswerSet"
ANSWER_REMOVED = "AnswerRemoved"
COMMENT_SET = "CommentSet"
COMPLETED = "Completed"
TRANSLATION_SWITCHED = "TranslationSwitched"
PAUSE_ENDS = ("Resumed", "Restarted")
ACTIVE_EVENTS = (CREATED, ANSWER_SET, ANSWER_REMOVED, COMMENT_SET, *PAUSE_ENDS)
CUTOFF_EVENTS = (
    "RejectedBySupervisor",
    "OpenedBySupervisor",
    "RejectedByHQ",
    "OpenedByHQ",
)

# A backward jump larger than this means the clock was set back; smaller jumps are normal synchronisation.
CLOCK_CHANGE_SECONDS = 180

# Columns that vary between raw or parsed events of the same interview and interviewer.
_EVENT_TEXT_COLUMNS = ["event", "parameters", "param", "answer", "roster_level"]
_PER_EVENT_COLUMNS = [
    "received_at",
    *_EVENT_TEXT_COLUMNS,
    "event_order",
    "timestamp_utc",
    "timestamp_local",
]
# Attribute that caches the partition count on the event log DataFrame.
_PARTITIONS_KEY = "_fieldaudit_partitions"


def interviewing_events(
    events: DataFrame,
    predicate: Column | None = None,
    raw: DataFrame | None = None,
    bundled: bool = False,
) -> DataFrame:
    """Return deduplicated interviewer events before the first supervisor or headquarters review.

    Events after that cutoff are requested corrections and don't reflect the interview itself.
    ``predicate`` is applied before the shuffle, because Spark can't push a later filter down that far.
    """
    return (
        with_cutoff_flags(events, predicate, raw, bundled)
        .where("is_interviewing")
        .drop("is_interviewing", "is_cut_off")
    )


def with_cutoff_flags(
    events: DataFrame,
    predicate: Column | None = None,
    raw: DataFrame | None = None,
    bundled: bool = False,
) -> DataFrame:
    """Return deduplicated interviewer and cutoff events with ``is_interviewing`` and ``is_cut_off`` flags.

    For events prepared on the fly, pass the ``raw`` log, where large interviews are cheaper to detect.
    ``bundled`` greatly reduces the shuffle size of raw or parsed events, but prevents column pruning.
    """
    event_order = F.col("event_order")
    is_cutoff_event = is_event_type(*CUTOFF_EVENTS)
    is_selected = (F.col("role") == INTERVIEWER_ROLE) & (
        F.lit(True) if predicate is None else predicate
    )
    sliced = ordered.slice_large_groups(
        events.where(is_selected | is_cutoff_event),
        ["interview__id"],
        ["event_order"],
        raw,
    )
    repartitioned = _repartition_events(sliced, events if raw is None else raw, bundled)
    lag_columns = {
        "_order": event_order,
        "_cut_off": F.when(is_cutoff_event, event_order),
    }
    no_prior_cutoff = F.col("_cut_off").isNull()
    return (
        ordered.with_previous(
            repartitioned.select(*sliced.columns), INTERVIEW, "event_order", lag_columns
        )
        .where(~event_order.eqNullSafe(F.col("_order")))
        .withColumns(
            {
                "is_interviewing": no_prior_cutoff & ~is_cutoff_event,
                "is_cut_off": no_prior_cutoff & is_cutoff_event,
            }
        )
        .drop(*lag_columns)
    )


def repartition_by_interview(
    tables: Sequence[DataFrame], event_log: DataFrame
) -> list[DataFrame]:
    """Repartition tables by interview, with a partition count sized for ``event_log``.

    The count is cached on the log, so the tables stay co-partitioned with its events and can be combined
    with them without another shuffle, even if the number of executors changes between calls.
    """
    num_partitions = vars(event_log).setdefault(
        _PARTITIONS_KEY, staging.partitions_for(event_log, event_log.count())
    )
    return [
        df.repartition(num_partitions, *INTERVIEW, *ordered.slice_columns(df))
        for df in tables
    ]


def filter_by_consent(events: DataFrame, consent: Consent) -> DataFrame:
    """Filter prepared events to interviews in which at least one event records consent."""
    is_consent = (F.col("variable_name") == consent.variable) & (
        F.col("answer") == consent.answer
    )
    flagged = ordered.with_aggregates(
        events, INTERVIEW, _consents=F.bool_or(is_consent)
    )
    return flagged.where("_consents").drop("_consents")


def is_event_type(*names: str) -> Column:
    """Return whether the event has one of the given names."""
    return F.col("event").isin(*names)


def is_active() -> Column:
    """Return whether an interviewing event has an active type and is in the interviewer's question scope."""
    scope = F.coalesce("question_scope", F.lit(INTERVIEWER_SCOPE))
    return is_event_type(*ACTIVE_EVENTS) & (scope == INTERVIEWER_SCOPE)


def is_answer() -> Column:
    """Return whether an interviewing event is active and sets the answer to a known question."""
    return is_active() & is_event_type(ANSWER_SET) & F.col("variable_name").isNotNull()


def duration() -> Column:
    """Return ``gap`` as elapsed time, or null if the clock moved backwards."""
    return F.when(F.col("gap") >= clock.span(0), F.col("gap"))


def is_clock_change() -> Column:
    """Return whether ``gap`` shows that the device clock was set back; never null."""
    return F.coalesce(F.col("gap") < clock.span(-CLOCK_CHANGE_SECONDS), F.lit(False))


def with_gaps(events: DataFrame) -> DataFrame:
    """Add ``gap``, the time between each active event and the previous one, skipping inactive events."""
    timestamp = F.when(is_active(), F.col("timestamp_local"))
    lagged = ordered.with_previous(
        events, INTERVIEW, "event_order", {"_time_before": timestamp}
    )
    return lagged.withColumn("gap", timestamp - F.col("_time_before")).drop(
        "_time_before"
    )


def active_gaps(events: DataFrame) -> DataFrame:
    """Filter to active events and add their ``gap``."""
    return with_gaps(events.where(is_active()))


def with_inner_answer_flag(events: DataFrame) -> DataFrame:
    """Add ``is_inner``, true for an answer timestamped between two adjacent answers on the same date.

    Dropping these timestamps preserves the first, minimum and maximum timestamp per interview and per
    interview date, both for answers and for all active events.
    """
    timestamp = F.when(
        is_active() & is_event_type(ANSWER_SET), F.col("timestamp_local")
    )
    window = Window.partitionBy(*INTERVIEW, *ordered.slice_columns(events)).orderBy(
        "event_order"
    )
    previous_time = F.col("_time_before")
    next_time = F.col("_time_after")
    is_inner = timestamp.between(previous_time, next_time) & (
        previous_time.cast("date") == next_time.cast("date")
    )
    adjacent_times = {
        "_time_before": F.lag(timestamp).over(window),
        "_time_after": F.lead(timestamp).over(window),
    }
    return (
        events.withColumns(adjacent_times)
        .withColumn("is_inner", F.coalesce(is_inner, F.lit(False)))
        .drop(*adjacent_times)
    )


def with_revision_flags(events: DataFrame) -> DataFrame:
    """Flag each item's final answer (``is_last``) and answers changed by the next one (``is_altered``)."""
    answer = F.when(is_answer(), F.coalesce("answer", F.lit("")))
    next_answer = F.col("_next_answer")
    is_altered = is_alteration(
        answer, next_answer, F.col("node_type"), F.col("yes_no_view")
    )
    hashed = with_item_hash(events)
    return (
        ordered.with_previous(
            hashed, HASHED_ITEM, "event_order", {"_next_answer": answer}, backwards=True
        )
        .withColumns(
            {
                "is_last": is_answer() & next_answer.isNull(),
                "is_altered": is_answer() & next_answer.isNotNull() & is_altered,
                "answer_hour": clock.nearest_half_hour(F.col("timestamp_local")),
            }
        )
        .drop("_next_answer")
    )


def with_sequence_jumps(events: DataFrame, *lag_columns: str) -> DataFrame:
    """Add ``sequence_jump`` to each final answer, relative to the previous final answer.

    A jump of 0 means the next question in the questionnaire. The ``previous`` struct holds the
    ``lag_columns`` of the previous final answer.
    """
    answer_struct = F.when(
        F.col("is_last"), F.struct("question_sequence", *lag_columns)
    )
    jump = F.col("question_sequence") - F.col("previous.question_sequence") - 1
    lagged = ordered.with_previous(
        events, INTERVIEW, "event_order", {"previous": answer_struct}
    )
    return lagged.withColumn("sequence_jump", F.when(F.col("is_last"), jump))


def last_answers(events: DataFrame) -> DataFrame:
    """Return the final answer event for each item, with ``answer_hour``."""
    return (
        with_revision_flags(events.where(is_answer()))
        .where("is_last")
        .fillna("", "responsible")
    )


def _repartition_events(
    events: DataFrame, event_log: DataFrame, bundled: bool
) -> DataFrame:
    """Repartition events with :func:`repartition_by_interview`, optionally bundling them for the shuffle.

    Sliced events are never bundled, so that later steps can read just the slices.
    """
    if not bundled or ordered.slice_columns(events):
        return repartition_by_interview(
            [reorder_columns_for_shuffle(events)], event_log
        )[0]
    per_event_columns = [name for name in _PER_EVENT_COLUMNS if name in events.columns]
    (repartitioned,) = repartition_by_interview(
        [bundles.bundle_rows(events, per_event_columns)], event_log
    )
    return bundles.unbundle_rows(repartitioned, per_event_columns)
