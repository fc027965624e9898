"""Item and unit feature queries, which join the event log with the final answers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from fieldaudit.functions.answers import MULTI_SELECT, SINGLE_SELECT, TEXT
from fieldaudit.keys import SURVEY
from fieldaudit.operators import profiles
from fieldaudit.plans import events as ev
from fieldaudit.plans import items, units
from fieldaudit.plans.matrices import FeatureMatrices
from fieldaudit.queries import inputs
from fieldaudit.queries.inputs import INTERVIEW_KEYS, ITEM_KEYS, UNIT_KEYS
from fieldaudit.queries.preparation import VALUE_COLUMNS
from fieldaudit.settings import Settings
from fieldaudit.sources.paradata import prepare_events
from fieldaudit.sources.tables import RawTables

# The numeric questions of the household questionnaires.
PIVOT_VARIABLES = (
    "age",
    "wage",
    "rooms",
    "income",
    "food_spend",
    "net_transfers",
    "loan_count",
    "plot_count",
    "plot_area",
    "harvest_kg",
)

_DIGIT_COLUMNS = ["numeric_response", "first_digit", "last_digit", "first_decimal"]
_CHOICE_COLUMNS = ["string_length", "answer_position", "answer_selected"]
ITEM_FEATURES = (
    "answer_hour",
    "answer_duration",
    "comment_duration",
    "answer_changed",
    "sequence_jump",
    "comment_count",
    "comment_length",
    *_DIGIT_COLUMNS,
    *_CHOICE_COLUMNS,
    "latitude",
    "longitude",
    "accuracy",
)


def item_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final answers set during the original interview, with their interviewer and answer hour."""
    fieldwork = inputs.fieldwork(spark, folder)
    return items.build_item_table(fieldwork.answers, fieldwork.events).select(
        *ITEM_KEYS,
        "survey_version",
        "responsible",
        "answer_hour",
        "node_type",
        *VALUE_COLUMNS,
    )


def item_digits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the value, first digit, last digit and first two decimals of every numeric item."""
    return inputs.load_numeric_items(spark, folder).select(
        *ITEM_KEYS, "responsible", *_DIGIT_COLUMNS
    )


def item_choices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's text length, single-select option position or fraction of multi-select options chosen."""
    choices = inputs.items(spark, folder, TEXT, SINGLE_SELECT, MULTI_SELECT)
    return choices.select(*ITEM_KEYS, "responsible", *_CHOICE_COLUMNS)


def item_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return a wide table with one row per item and one column per feature."""
    fieldwork = inputs.fieldwork(
        spark, folder, items.settings_for_columns(ITEM_FEATURES)
    )
    return fieldwork.item_features().select(*ITEM_KEYS, "responsible", *ITEM_FEATURES)


def unit_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return each unit with its interview's durations, pauses, clock changes and answer counts."""
    features = [
        "total_duration",
        "total_elapse",
        "time_changed",
        "days_from_start",
        "pause_count",
        "pause_duration",
        "number_answered",
        "number_unanswered",
    ]
    fieldwork = inputs.fieldwork(spark, folder, Settings(features))
    return fieldwork.units.select(*UNIT_KEYS, "survey_version", *features)


def interview_fact_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each unit for back-checks: start and end times, pauses, language switches and post-cutoff answers."""
    raw = RawTables(spark, folder)
    events = prepare_events(
        ev.with_cutoff_flags(raw.paradata), raw.questions(shared_options=False)
    )
    return units.build_fact_sheets(events).select(
        *UNIT_KEYS,
        "started_at",
        "ended_at",
        "active_days",
        "pause_list",
        "translation_positions",
        "cut_off_event",
        "is_completed",
        "answers_before",
        "answers_after",
    )


def feature_pivot(
    spark: SparkSession,
    folder: str,
    feature: str = "numeric_response",
    variables: Sequence[str] = PIVOT_VARIABLES,
    condition: Column | None = None,
) -> DataFrame:
    """Pivot an item feature to one row per roster row and interviewer, and one column per question."""
    row_keys = [*INTERVIEW_KEYS, "roster_level", "responsible"]
    item_features = _load_item_features(spark, folder, [feature], condition)
    return profiles.pivot_feature(
        item_features, feature, row_keys, "variable_name", variables, condition
    )


def pivot_column_pruning(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the :func:`feature_pivot` columns that are too sparse or vary too little in each survey."""
    return profiles.column_usability(
        feature_pivot(spark, folder), PIVOT_VARIABLES, SURVEY
    )


def item_feature_matrices(
    spark: SparkSession,
    folder: str,
    features: Sequence[str] = ITEM_FEATURES,
    condition: Column | None = None,
    min_cells: int = 100,
    drop_columns: bool = True,
) -> DataFrame:
    """Pivot each item feature by question, by default dropping columns that are too sparse or vary too little."""
    item_features = _load_item_features(spark, folder, features, condition)
    return FeatureMatrices.of(
        item_features, features, condition, min_cells, drop_columns
    ).rows()


def _load_item_features(
    spark: SparkSession, folder: str, features: Sequence[str], condition: Column | None
) -> DataFrame:
    """Load items with the given features. ``condition`` may reference any feature; Spark prunes unused columns."""
    enabled_features = items.settings_for_columns(features).features
    if condition is None and len(enabled_features) == 1:
        return inputs.load_items_with_feature(spark, folder, *enabled_features)
    return inputs.fieldwork(
        spark, folder, items.settings_for_columns([*ITEM_FEATURES, *features])
    ).item_features()
