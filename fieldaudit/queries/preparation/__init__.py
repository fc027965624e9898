"""Queries that build the prepared tables: questionnaire nodes, events and long-format answers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldaudit.functions.answers import GPS, MULTI_SELECT, TEXT_LIST
from fieldaudit.jobs.refreshing import refresh_prepared_tables
from fieldaudit.keys import VERSION
from fieldaudit.operators import staging
from fieldaudit.queries.inputs import EVENT_KEYS, ITEM_KEYS, resolve_output_folder
from fieldaudit.sources import microdata, prepared
from fieldaudit.sources.paradata import deduplicate_events, prepare_events
from fieldaudit.sources.store import LOAD_ID_COLUMN
from fieldaudit.sources.tables import RawTables

VALUE_COLUMNS = [
    "is_unanswered",
    "value_text",
    "value_num",
    "value_list",
    "latitude",
    "longitude",
    "accuracy",
]

_ANSWER_KEYS = [*ITEM_KEYS, "survey_version"]


def questionnaire_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return all questionnaire nodes with their sequence numbers and section paths."""
    return (
        RawTables(spark, folder)
        .nodes(shared_options=False)
        .select(
            *VERSION,
            "qnr_seq",
            "node_type",
            "parents",
            "question_sequence",
            "variable_name",
            "title",
            "question_text",
            "question_scope",
            "is_roster",
            "is_integer",
            "yes_no_view",
            "is_filtered_combobox",
            "cascade_from_question_id",
            "categories_id",
        )
    )


def question_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return each named node with its option codes and whether they are linked to another question."""
    named_nodes = RawTables(spark, folder).nodes().where(F.col("variable_name") != "")
    return named_nodes.select(
        *VERSION,
        "qnr_seq",
        "variable_name",
        "node_type",
        "answer_sequence",
        "n_answers",
        "is_linked",
        "parent_titles",
    )


def paradata_prepared(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated events with parsed parameters, local timestamps and question metadata."""
    raw = RawTables(spark, folder)
    deduplicated_events = deduplicate_events(raw.paradata.drop("received_at"))
    return prepare_events(
        deduplicated_events, raw.questions(shared_options=False)
    ).select(
        *EVENT_KEYS,
        "survey_version",
        "event",
        "responsible",
        "role",
        "timestamp_local",
        "param",
        "answer",
        "roster_level",
        "variable_name",
        "node_type",
        "question_scope",
        "question_sequence",
        "yes_no_view",
    )


def scalar_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the answers to single-column questions in long format."""
    raw = RawTables(spark, folder)
    answers = microdata.parse_scalar_cells(
        microdata.melt_scalar_columns(raw.wide), raw.questions(shared_options=False)
    )
    return answers.select(
        *_ANSWER_KEYS, "node_type", "is_unanswered", "value_text", "value_num"
    )


def multi_select_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the selected option codes for each answered multi-select with fixed options."""
    answers = _load_multi_column_answers(
        spark, folder, (F.col("node_type") == MULTI_SELECT) & ~F.col("is_linked")
    )
    return answers.select(
        *_ANSWER_KEYS, F.col("value_list").cast("array<int>").alias("codes")
    )


def list_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries of each text list and linked multi-select, with padding removed."""
    node_type = F.col("node_type")
    is_list = (node_type == TEXT_LIST) | (
        (node_type == MULTI_SELECT) & F.col("is_linked")
    )
    answers = _load_multi_column_answers(spark, folder, is_list)
    return answers.select(
        *_ANSWER_KEYS,
        "node_type",
        "is_unanswered",
        F.col("value_list").alias("entries"),
    )


def gps_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each GPS answer parsed into five typed columns."""
    answers = _load_multi_column_answers(spark, folder, F.col("node_type") == GPS)
    return answers.select(
        *_ANSWER_KEYS, "latitude", "longitude", "accuracy", "altitude", "captured_at"
    )


def microdata_long(spark: SparkSession, folder: str) -> DataFrame:
    """Return the answers for all question types, roster levels and versions in one long-format table."""
    raw = RawTables(spark, folder)
    answers = microdata.prepare_answers(raw.wide, raw.questions())
    return answers.select(
        *_ANSWER_KEYS, "node_type", "qnr_seq", "n_answers", *VALUE_COLUMNS
    )


def prepared_tables_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    first_run: datetime = datetime(2024, 4, 15),
) -> DataFrame:
    """Write the prepared tables as of ``first_run``, refresh them, and return counts per table and version."""
    store = prepared.PreparedStore(
        spark, resolve_output_folder(spark, output, "prepared")
    )
    refresh_prepared_tables(RawTables(spark, folder, as_of=first_run), store)
    second_load_id = refresh_prepared_tables(RawTables(spark, folder), store)
    all_rows = staging.union(
        df.withColumn("table_name", F.lit(table.name))
        for table, df in zip(prepared.TABLES, store.tables())
    )
    counts = all_rows.groupBy("table_name", *VERSION).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("interview__id").alias("n_interviews"),
    )
    return counts.join(store.versions(), VERSION).select(
        *counts.columns,
        F.col(LOAD_ID_COLUMN).eqNullSafe(second_load_id).alias("was_reloaded"),
    )


def _load_multi_column_answers(
    spark: SparkSession, folder: str, question_filter: Column
) -> DataFrame:
    raw = RawTables(spark, folder)
    questions = raw.questions(shared_options=False).where(question_filter)
    return microdata.parse_column_groups(
        microdata.melt_column_groups(raw.wide), questions
    )
