"""Schemas and storage for the three prepared tables. Each survey version is replaced as a unit."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from fieldaudit.keys import VERSION
from fieldaudit.operators import staging
from fieldaudit.sources.exports import ALL_EXPORTS, Selection
from fieldaudit.sources.pieces import REJECT_SCHEMA
from fieldaudit.sources.store import (
    LOAD_ID_COLUMN,
    Store,
    TableSpec,
    get_load_ids,
    get_latest_records,
)

LOADED = "loaded"

NODES = TableSpec(
    "questionnaire_nodes",
    "qnr_seq int, node_type string, parents string, parent_titles array<string>,"
    " question_sequence int, variable_name string, title string, question_text string,"
    " question_scope int, is_roster boolean, is_integer boolean, yes_no_view boolean,"
    " is_filtered_combobox boolean, cascade_from_question_id string, categories_id string,"
    " is_linked boolean, answer_sequence array<int>, n_answers int, node_json string,"
    " survey_name string, survey_version string",
    divided_by=VERSION,
)
EVENTS = TableSpec(
    "paradata_prepared",
    "interview__id string, event_order bigint, event string, responsible string, role int,"
    " timestamp_utc timestamp_ntz, timestamp_local timestamp_ntz, received_at timestamp_ntz,"
    " param string, answer string, roster_level string, variable_name string, node_type string,"
    " question_scope int, question_sequence int, yes_no_view boolean,"
    " survey_name string, survey_version string",
    divided_by=VERSION,
    searched_by=["interview__id"],
)
ANSWERS = TableSpec(
    "microdata_long",
    "interview__id string, variable_name string, roster_level string, node_type string,"
    " qnr_seq int, n_answers int, is_unanswered boolean, value_text string, value_num double,"
    " value_list array<string>, latitude double, longitude double, accuracy double,"
    " altitude double, captured_at timestamp_ntz, survey_name string, survey_version string",
    divided_by=VERSION,
)
VERSIONS = TableSpec(
    "versions",
    "survey_name string, survey_version string, status string, node_rows bigint,"
    " event_rows bigint, answer_rows bigint, unanswered_rows bigint, last_received_at timestamp_ntz",
)
REJECTS = TableSpec("rejects", REJECT_SCHEMA)

_COUNTS = ("node_rows", "event_rows", "answer_rows", "unanswered_rows")


class PreparedTables(NamedTuple):
    """Questionnaire nodes with their options, prepared events and long-format answers."""

    nodes: DataFrame
    events: DataFrame
    answers: DataFrame


TABLES = (NODES, EVENTS, ANSWERS)


class PreparedStore(Store):
    """Store for the prepared tables that tracks which load holds each survey version."""

    def versions(self) -> DataFrame:
        """Return the latest ``status``, row counts and ``load`` for each known version."""
        return get_latest_records(self.read(VERSIONS), VERSION)

    def rejects(self) -> DataFrame:
        """Return the files and lines rejected by each load, with their ``reason``."""
        return self.read(REJECTS)

    def tables(self, selection: Selection = ALL_EXPORTS) -> PreparedTables:
        """Read the current rows of the selected versions (all versions by default)."""
        is_selected = selection.condition()
        current_versions = self.versions().where(
            is_selected & (F.col("status") == LOADED)
        )
        current_versions = staging.prepare_lookup(
            current_versions.select(*VERSION, LOAD_ID_COLUMN)
        )
        load_ids = get_load_ids(current_versions)

        def read_current_rows(table: TableSpec) -> DataFrame:
            rows = self.read(table, load_ids).where(is_selected)
            return rows.join(
                current_versions, [*VERSION, LOAD_ID_COLUMN], "left_semi"
            ).drop(LOAD_ID_COLUMN)

        return PreparedTables(
            *staging.run_in_parallel(
                self.spark, *(partial(read_current_rows, t) for t in TABLES)
            )
        )

    def replace_versions(
        self,
        load_id: int,
        versions: DataFrame,
        prepared: PreparedTables,
        small_partitions: bool = False,
        are_arranged: bool = False,
    ) -> None:
        """Write replacement rows for ``versions`` as part of a load, and record each version's ``status``.

        Set ``are_arranged`` to skip the shuffle if events and answers are already range-partitioned by version.
        """

        def write_table(table: TableSpec, df: DataFrame) -> GroupedData:
            if are_arranged and table is not NODES:
                self.write_arranged(table, load_id, df)
            else:
                self.write(table, load_id, df, small_folders=small_partitions)
            return self.read(table, [load_id]).groupBy(*VERSION)

        write_jobs = (
            partial(write_table, table, df) for table, df in zip(TABLES, prepared)
        )
        nodes, events, answers = staging.run_in_parallel(self.spark, *write_jobs)
        row_count = F.count(F.lit(1))
        for table_stats in (
            nodes.agg(row_count.alias("node_rows")),
            events.agg(
                row_count.alias("event_rows"),
                F.max("received_at").alias("last_received_at"),
            ),
            answers.agg(
                row_count.alias("answer_rows"),
                F.count_if("is_unanswered").alias("unanswered_rows"),
            ),
        ):
            versions = versions.join(table_stats, VERSION, "left")
        is_loaded = F.col("status") == LOADED
        filled_counts = {
            name: F.when(is_loaded, F.coalesce(name, F.lit(0))) for name in _COUNTS
        }
        self.write(VERSIONS, load_id, versions.withColumns(filled_counts))
