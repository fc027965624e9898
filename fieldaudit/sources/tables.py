"""Schemas and readers for the raw input tables, each stored as a Parquet dataset in one folder."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldaudit.functions.clock import timestamp_ntz_literal
from fieldaudit.operators import staging
from fieldaudit.sources.questionnaire import (
    flatten_documents,
    build_question_lookup,
    add_answer_options,
)

SCHEMAS = {
    "paradata": (
        "interview__id string, event_order bigint, event string, responsible string, role int,"
        " timestamp_utc timestamp_ntz, tz_offset string, parameters string, survey_name string,"
        " survey_version string, received_at timestamp_ntz"
    ),
    "questionnaires": "survey_name string, survey_version string, document_json string",
    "answer_categories": "categories_id string, row_position int, option_code int",
    "export_files": (
        "file_path string, modified_at timestamp_ntz, zip_password string, file_bytes binary"
    ),
    "unzipped_files": "file_path string, byte_offset bigint, block_bytes binary",
    "field_staff": "responsible string, team string, warned_at timestamp_ntz",
    "review_outcomes": (
        "review_id bigint, interview__id string, reviewed_at timestamp_ntz, is_fake boolean"
    ),
}
# A wide table holds the final answers of one roster level. Its non-key columns vary by survey.
WIDE_KEY_SCHEMA = "interview__id string, survey_name string, survey_version string"
WIDE_TABLES = ("households", "household_members", "farm_plots", "plot_crops")


class SchemaError(ValueError):
    """Raised when an input table has a missing column or a column of the wrong type."""


def check_schema(df: DataFrame, schema: str, table: str) -> list[str]:
    """Validate the required columns and return their names, or raise a SchemaError listing all mismatches."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    errors = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
    return list(expected_types)


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a table defined in :data:`SCHEMAS`, validate its schema and select the declared columns."""
    df = spark.read.parquet(path)
    return df.select(*check_schema(df, SCHEMAS[table], table))


@dataclass
class RawTables:
    """Reader for a folder with one ``<table>.parquet`` per raw table. Schemas are validated on first use.

    If ``as_of`` (UTC) is set, the event log only includes events the server received before that time.
    """

    spark: SparkSession
    folder: str
    wide_names: Sequence[str] = WIDE_TABLES
    as_of: datetime | None = None

    def read(self, table: str) -> DataFrame:
        """Read a table defined in :data:`SCHEMAS`."""
        return read_table(self.spark, self._path(table), table)

    @cached_property
    def paradata(self) -> DataFrame:
        """The event log."""
        events = self.read("paradata")
        return (
            events.where(F.col("received_at") < timestamp_ntz_literal(self.as_of))
            if self.as_of
            else events
        )

    def nodes(self, shared_options: bool = True) -> DataFrame:
        """Return the questionnaire nodes, with or without the options from shared category lists."""
        categories = self.read("answer_categories") if shared_options else None
        return add_answer_options(
            flatten_documents(self.read("questionnaires")), categories
        )

    def questions(self, shared_options: bool = True) -> DataFrame:
        """Return the named :meth:`nodes` as a lookup table for joining to events and answers."""
        return build_question_lookup(self.nodes(shared_options))

    @cached_property
    def wide(self) -> list[DataFrame]:
        """The wide answer tables."""
        return staging.run_in_parallel(
            self.spark, *(partial(self._wide, t) for t in self.wide_names)
        )

    def _wide(self, table: str) -> DataFrame:
        df = self.spark.read.parquet(self._path(table))
        check_schema(df, WIDE_KEY_SCHEMA, table)
        if non_string_columns := [
            name for name, data_type in df.dtypes if data_type != "string"
        ]:
            raise SchemaError(
                f"table {table}: {', '.join(non_string_columns)} should be text, as exported"
            )
        return df

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
