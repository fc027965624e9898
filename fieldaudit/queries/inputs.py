"""Input loaders for the named queries. Each reads only the raw tables it needs."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldaudit.functions.answers import MULTI_SELECT, NUMERIC, SINGLE_SELECT
from fieldaudit.keys import ITEM, QUESTION
from fieldaudit.operators import groups, staging
from fieldaudit.plans import events as ev
from fieldaudit.plans.fieldwork import (
    Fieldwork,
    items_and_units_from_raw,
    repartition_wide_tables,
)
from fieldaudit.plans.items import (
    feature_columns,
    build_item_table,
    with_content_features,
)
from fieldaudit.settings import Settings
from fieldaudit.sources import microdata
from fieldaudit.sources.paradata import prepare_events
from fieldaudit.sources.tables import RawTables

# Leading key columns of query results, in display order.
INTERVIEW_KEYS = ["survey_name", "interview__id"]
EVENT_KEYS = [*INTERVIEW_KEYS, "event_order"]
ITEM_KEYS = [*INTERVIEW_KEYS, "variable_name", "roster_level"]
UNIT_KEYS = [*INTERVIEW_KEYS, "responsible"]

# Features that apply to only one question type.
_NODE_TYPE_BY_FEATURE = {
    "answer_position": SINGLE_SELECT,
    "answer_selected": MULTI_SELECT,
    "first_decimal": NUMERIC,
    "first_digit": NUMERIC,
    "multi_option_question": MULTI_SELECT,
    "numeric_response": NUMERIC,
    "single_question": SINGLE_SELECT,
}


def events(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    """Load prepared interviewing events, optionally filtered to the event types in ``names``."""
    raw = RawTables(spark, folder)
    interviewing_events, questions = staging.run_in_parallel(
        spark,
        lambda: ev.interviewing_events(
            raw.paradata, ev.is_event_type(*names) if names else None
        ),
        lambda: raw.questions(shared_options=False),
    )
    return prepare_events(interviewing_events, questions)


def numeric_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Load the non-null answers to numeric questions as ``value_num``."""
    raw = RawTables(spark, folder)
    wide_tables, questions = staging.run_in_parallel(
        spark, lambda: raw.wide, lambda: raw.questions(shared_options=False)
    )
    answers = microdata.prepare_answers(wide_tables, questions, [NUMERIC])
    return answers.select(*ITEM, "value_num").where(F.col("value_num").isNotNull())


def per_question(
    rows: DataFrame, operator: Callable[..., DataFrame], value_column: str, *args: Any
) -> DataFrame:
    """Checkpoint ``rows`` and apply a multi-pass operator to ``value_column``, grouped by question."""
    rows, question_groups = groups.checkpoint_and_size_groups(rows, QUESTION)
    return operator(rows, value_column, question_groups, *args)


def fieldwork(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> Fieldwork:
    """Load the inputs for a scoring run."""
    return Fieldwork.from_raw(RawTables(spark, folder), settings)


def node_types_for_feature(feature: str) -> list[str]:
    """Return the question types an item feature is restricted to, or an empty list if it is unrestricted."""
    return [_NODE_TYPE_BY_FEATURE[feature]] if feature in _NODE_TYPE_BY_FEATURE else []


def load_items_with_feature(
    spark: SparkSession, folder: str, feature: str
) -> DataFrame:
    """Load the items that ``feature`` applies to, with that feature computed."""
    if node_types := node_types_for_feature(feature):
        return items(spark, folder, *node_types).select(
            *feature_columns(Settings([feature]))
        )
    return fieldwork(spark, folder, Settings([feature])).item_features()


def items_and_units(
    spark: SparkSession, folder: str, *features: str
) -> tuple[DataFrame, DataFrame]:
    """Load the items that any of ``features`` applies to, with those features computed, and all units."""
    node_types = [_NODE_TYPE_BY_FEATURE.get(feature) for feature in features]
    return items_and_units_from_raw(
        RawTables(spark, folder),
        Settings(features),
        node_types if all(node_types) else [],
    )


def items(spark: SparkSession, folder: str, *node_types: str) -> DataFrame:
    """Load items with their answer content features, optionally filtered to the given question types."""
    raw = RawTables(spark, folder)
    questions, paradata, wide_tables = staging.run_in_parallel(
        spark, raw.questions, lambda: raw.paradata, lambda: repartition_wide_tables(raw)
    )
    type_filter = F.col("node_type").isin(*node_types) if node_types else F.lit(True)
    answer_events = ev.interviewing_events(
        prepare_events(paradata, questions), ev.is_answer() & type_filter, paradata
    )
    item_table = build_item_table(
        microdata.prepare_answers(wide_tables, questions, node_types), answer_events
    )
    return with_content_features(item_table, questions)


def load_numeric_items(spark: SparkSession, folder: str) -> DataFrame:
    """Load the items with a non-null ``numeric_response``."""
    return items(spark, folder, NUMERIC).where(F.col("numeric_response").isNotNull())


def resolve_output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """Return ``output`` if provided, otherwise a new scratch path."""
    return output or staging.new_scratch_path(spark, name)
