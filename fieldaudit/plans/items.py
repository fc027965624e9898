"""Item-level features, derived from each answer's event history and from its content."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldaudit.functions import answers, numbers
from fieldaudit.functions.clock import interval_to_seconds, span
from fieldaudit.keys import HASHED_ITEM, ITEM, UNIT, VERSION, with_item_hash
from fieldaudit.operators import ordered, staging
from fieldaudit.plans import events as ev
from fieldaudit.settings import Settings, validate_names

# Item columns added by each feature flag. Behaviour columns come from events, content columns from answers.
_BEHAVIOUR_COLUMN_BY_FEATURE = {
    "answer_hour_set": "answer_hour",
    "answer_duration": "answer_duration",
    "comment_duration": "comment_duration",
    "answer_changed": "answer_changed",
    "sequence_jump": "sequence_jump",
    "comment_set": "comment_count",
    "comment_length": "comment_length",
}
_CONTENT_COLUMNS_BY_FEATURE = {
    "numeric_response": ["numeric_response"],
    "first_digit": ["first_digit"],
    "last_digit": ["last_digit"],
    "first_decimal": ["first_decimal"],
    "string_length": ["string_length"],
    "answer_position": ["answer_position"],
    "answer_selected": ["answer_selected"],
    "gps": ["latitude", "longitude", "accuracy"],
    "single_question": ["option_code"],
    "multi_option_question": ["value_list"],
}
_QUESTION_PROPERTIES = [
    "is_integer",
    "answer_sequence",
    "is_filtered_combobox",
    "cascade_from_question_id",
]


def behaviour_columns(settings: Settings) -> list[str]:
    """Return the event-derived item columns for the enabled features."""
    return [
        column
        for feature, column in _BEHAVIOUR_COLUMN_BY_FEATURE.items()
        if settings.uses(feature)
    ]


def feature_columns(settings: Settings) -> list[str]:
    """Return all output columns of :func:`item_features` for the enabled features."""
    content_columns = (
        name
        for feature, names in _CONTENT_COLUMNS_BY_FEATURE.items()
        if settings.uses(feature)
        for name in names
    )
    base_columns = [*ITEM, "responsible", "node_type", "is_unanswered", "value_num"]
    return [*base_columns, *behaviour_columns(settings), *content_columns]


def unused_event_columns(settings: Settings) -> list[str]:
    """Return the timestamp and text columns of prepared events that don't affect items or unit keys."""
    is_required = {
        "received_at": False,
        "timestamp_utc": False,
        "timestamp_local": settings.uses(
            "answer_hour_set", "answer_duration", "comment_duration"
        ),
        "answer": settings.uses("answer_changed", "comment_length")
        or settings.consent is not None,
    }
    return [name for name in is_required if not is_required[name]]


def settings_for_columns(columns: Sequence[str]) -> Settings:
    """Return settings that enable only the features needed for the given item columns."""
    feature_by_column = {
        column: feature for feature, column in _BEHAVIOUR_COLUMN_BY_FEATURE.items()
    }
    feature_by_column |= {
        column: feature
        for feature, names in _CONTENT_COLUMNS_BY_FEATURE.items()
        for column in names
    }
    validate_names(columns, feature_by_column, "feature of items")
    return Settings({feature_by_column[column] for column in columns})


def aggregate_item_events(events: DataFrame, names: Sequence[str]) -> DataFrame:
    """Group events by item and compute the named aggregates."""
    item_events = events.where(F.col("variable_name").isNotNull())
    return _convert_durations_to_seconds(
        item_events.groupBy(*ITEM).agg(
            *staging.alias_columns(**_item_aggregations(names))
        )
    )


def with_behaviour_features(
    events_with_gaps: DataFrame, settings: Settings
) -> DataFrame:
    """Add each item's :func:`behaviour_columns` to its last answer event."""
    aggs = _item_aggregations(behaviour_columns(settings))
    events = _convert_durations_to_seconds(
        ordered.with_aggregates(
            ev.with_revision_flags(events_with_gaps), HASHED_ITEM, **aggs
        )
    )
    return ev.with_sequence_jumps(events) if settings.uses("sequence_jump") else events


def count_answer_removals(events: DataFrame) -> DataFrame:
    """Compute ``answer_removed`` per unit and question, across roster rows and regardless of later events."""
    removals = events.where(ev.is_event_type(ev.ANSWER_REMOVED)).fillna(
        "", ["responsible", "variable_name"]
    )
    return removals.groupBy(*UNIT, "variable_name").agg(
        F.count(F.lit(1)).alias("answer_removed")
    )


def build_item_table(long_answers: DataFrame, events: DataFrame) -> DataFrame:
    """Return the final answers set during interviewing, with ``responsible`` and ``answer_hour``."""
    last_answers = ev.last_answers(events).select(*ITEM, "responsible", "answer_hour")
    return _join_items(long_answers, last_answers)


def with_content_features(items: DataFrame, questions: DataFrame) -> DataFrame:
    """Add features derived from the answer value: digits, text length and selected options."""
    join_keys = [*VERSION, "variable_name"]
    node_type = F.col("node_type")
    numeric_value = F.col("value_num")
    option_count = F.col("n_answers")
    numeric_text = F.when(
        (node_type == answers.NUMERIC) & numeric_value.isNotNull(), F.col("value_text")
    )
    # Searchable and cascading lists show different options to each respondent, so they aren't comparable.
    is_static_select = (
        (node_type == answers.SINGLE_SELECT)
        & ~F.col("is_filtered_combobox")
        & F.col("cascade_from_question_id").isNull()
    )
    position = answers.option_position(numeric_value, F.col("answer_sequence"))
    selected_fraction = F.try_divide(F.array_size("value_list"), option_count)
    features = {
        "numeric_response": F.when(node_type == answers.NUMERIC, numeric_value),
        "first_digit": numbers.first_digit(numeric_text),
        "last_digit": numbers.last_digit(numeric_text),
        "first_decimal": F.when(
            ~F.col("is_integer"), numbers.first_two_decimals(numeric_text)
        ),
        "string_length": F.when(node_type == answers.TEXT, F.length("value_text")),
        "option_code": F.when(is_static_select & (option_count > 1), numeric_value),
        "answer_position": F.when(is_static_select & (option_count > 2), position),
        "answer_selected": F.when(node_type == answers.MULTI_SELECT, selected_fraction),
    }
    enriched_items = items.join(
        questions.select(*join_keys, *_QUESTION_PROPERTIES), join_keys, "left"
    )
    return enriched_items.select(*items.columns, *staging.alias_columns(**features))


def item_features(
    long_answers: DataFrame,
    enriched_events: DataFrame,
    questions: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return one row per item with the enabled feature columns."""
    last_answers = enriched_events.where("is_last").select(
        *ITEM, "responsible", *behaviour_columns(settings)
    )
    items = _join_items(long_answers, last_answers.fillna("", "responsible"))
    return with_content_features(items, questions).select(*feature_columns(settings))


def build_items_and_events(
    long_answers: DataFrame,
    events: DataFrame,
    questions: DataFrame,
    settings: Settings,
    event_columns: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return :func:`item_features` and the ``event_columns`` of all events, backed by one staged table."""
    item_columns = feature_columns(settings)
    event_features = ["responsible", *behaviour_columns(settings)]
    enriched_answers = with_content_features(long_answers, questions).select(
        *(c for c in item_columns if c not in event_features)
    )
    required_columns = dict.fromkeys(
        [
            *ITEM,
            *event_features,
            *event_columns,
            "is_last",
            *ordered.slice_columns(events),
        ]
    )
    joined = _join_events_to_answers(
        events.select(*required_columns), enriched_answers, F.col("is_last")
    )
    staged = staging.stage_table(
        joined.select(
            *dict.fromkeys([*item_columns, *event_columns]), "_is_item", "_is_event"
        ),
        "items",
    )
    return staged.where("_is_item").select(*item_columns).fillna(
        "", "responsible"
    ), staged.where("_is_event").select(*event_columns)


def items_and_units(
    long_answers: DataFrame, events: DataFrame, questions: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return :func:`item_features` and the distinct unit keys."""
    items, unit_keys = build_items_and_events(
        long_answers, events.where(ev.is_active()), questions, settings, UNIT
    )
    return items, unit_keys.where(F.col("responsible") != "").distinct()


def _join_items(long_answers: DataFrame, last_answers: DataFrame) -> DataFrame:
    return (
        _join_events_to_answers(last_answers, long_answers, F.lit(True))
        .where("_is_item")
        .drop("_is_item", "_is_event")
    )


def _join_events_to_answers(
    events: DataFrame, long_answers: DataFrame, is_last: Column
) -> DataFrame:
    """Join each item's single last event to its answers (``_is_item``) and keep every event once (``_is_event``).

    A union and window avoid a shuffle when both inputs are already partitioned by interview. A regular
    join would reshuffle both sides on the full join key.
    """
    row_type = F.col("_side")
    last_event_type = 0
    answer_type = 1
    other_event_type = 2
    combined = staging.union(
        [
            long_answers.dropna(subset=ITEM).withColumn("_side", F.lit(answer_type)),
            events.withColumn(
                "_side", F.when(is_last, last_event_type).otherwise(other_event_type)
            ),
        ]
    )
    slice_keys = (
        F.when(row_type == other_event_type, F.col(name))
        for name in ordered.slice_columns(events)
    )
    item_window = Window.partitionBy(*HASHED_ITEM, *slice_keys).orderBy(row_type)
    running_window = item_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_answer = row_type == answer_type
    joined_columns = {
        name: F.when(is_answer, F.first(name).over(running_window)).otherwise(
            F.col(name)
        )
        for name in events.columns
        if name not in ITEM
    }
    joined_columns["_is_item"] = is_answer & (
        F.first(row_type).over(running_window) == last_event_type
    )
    # If a last event has matching answers, the first answer row replaces it as the event row.
    prev_type = F.lag(row_type, 1, other_event_type).over(item_window)
    next_type = F.lead(row_type, 1, other_event_type).over(item_window)
    joined_columns["_is_event"] = F.when(
        is_answer, prev_type == last_event_type
    ).otherwise(next_type != answer_type)
    return (
        with_item_hash(combined)
        .select(*long_answers.columns, *staging.alias_columns(**joined_columns))
        .where("_is_item OR _is_event")
    )


def _item_aggregations(names: Sequence[str]) -> dict[str, Column]:
    """Return the named aggregate expressions over an item's events, ignoring names that aren't aggregates."""
    is_comment = ev.is_event_type(ev.COMMENT_SET)
    duration, zero_interval = ev.duration(), span(0)

    def sum_duration(condition: Column) -> Column:
        return F.sum(F.coalesce(F.when(condition, duration), zero_interval))

    aggs = {
        "times_set": F.count_if(ev.is_answer()),
        "answer_changed": F.count_if("is_altered"),
        "answer_duration": sum_duration(
            ev.is_event_type(ev.ANSWER_SET, ev.ANSWER_REMOVED)
        ),
        "comment_duration": sum_duration(is_comment),
        "comment_count": F.sum(F.when(is_comment, 1)),
        "comment_length": F.sum(
            F.when(is_comment, F.coalesce(F.length("answer"), F.lit(0)))
        ),
    }
    return {name: aggs[name] for name in names if name in aggs}


def _convert_durations_to_seconds(df: DataFrame) -> DataFrame:
    duration_columns = [
        name for name in ("answer_duration", "comment_duration") if name in df.columns
    ]
    return df.withColumns(
        {name: interval_to_seconds(F.col(name)) for name in duration_columns}
    )
