"""Prepare the event log by parsing event parameters and adding local timestamps and question properties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.functions.answers import split_off_roster, split_off_variable
from fieldaudit.functions.clock import to_local_time
from fieldaudit.keys import VERSION
from fieldaudit.operators import staging

_QUESTION_PROPERTIES = [
    "variable_name",
    "node_type",
    "question_scope",
    "question_sequence",
    "yes_no_view",
]
# Columns that vary between the events of an interview: strings first, then numeric values.
_HIGH_CARDINALITY_COLUMNS = [
    "event",
    "parameters",
    "param",
    "answer",
    "event_order",
    "timestamp_utc",
    "timestamp_local",
]


def reorder_columns_for_shuffle(events: DataFrame) -> DataFrame:
    """Move high-cardinality columns last, so values shared by adjacent rows compress as one byte run in a shuffle."""
    trailing_columns = [
        name for name in _HIGH_CARDINALITY_COLUMNS if name in events.columns
    ]
    return events.select(
        *(name for name in events.columns if name not in trailing_columns),
        *trailing_columns
    )


def deduplicate_events(paradata: DataFrame) -> DataFrame:
    """Drop duplicate rows, using range partitions of bounded size that cluster by version and interview."""
    return staging.into_ranges(
        paradata, [*VERSION, "interview__id", "event_order"]
    ).distinct()


def prepare_events(paradata: DataFrame, questions: DataFrame) -> DataFrame:
    """Split ``parameters`` into its three fields, and add the local timestamp and question properties.

    All rows are preserved, including duplicates and events whose variable is not in the questionnaire.
    """
    return with_question_properties(parse_event_fields(paradata), questions)


def parse_event_fields(paradata: DataFrame) -> DataFrame:
    """Split ``parameters`` and add the local time: the steps of :func:`prepare_events` that need no questionnaire."""
    local_time = to_local_time(F.col("timestamp_utc"), F.col("tz_offset"))
    param, remainder = split_off_variable(F.col("parameters"))
    answer, roster_level = split_off_roster(F.col("_rest"))
    return (
        paradata.withColumns(
            {"timestamp_local": local_time, "param": param, "_rest": remainder}
        )
        .withColumns({"answer": answer, "roster_level": roster_level})
        .drop("parameters", "tz_offset", "_rest")
    )


def with_question_properties(events: DataFrame, questions: DataFrame) -> DataFrame:
    """Left-join question properties onto the output of :func:`parse_event_fields`."""
    properties = questions.select(
        *VERSION, F.col("variable_name").alias("param"), *_QUESTION_PROPERTIES
    )
    return events.join(properties, [*VERSION, "param"], "left")
