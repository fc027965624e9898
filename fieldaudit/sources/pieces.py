"""Parse chunks of extracted export files into events, answer cells and questionnaire documents.

Each chunk carries its own header, so one query plan handles any number of file layouts. The layout is
resolved once per chunk and then applied to its lines. Parsing keeps every line and tags invalid ones
with a ``reason``, so one materialized result provides both the valid rows and the rejects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.functions import cells
from fieldaudit.keys import VERSION
from fieldaudit.operators import staging
from fieldaudit.sources import archives, exports, microdata
from fieldaudit.sources.microdata import ID_SUFFIX, SUFFIX_SEPARATOR, SYSTEM_COLUMNS

# Required event log columns, in any order.
EVENT_HEADER = (
    "interview__id",
    "order",
    "event",
    "responsible",
    "role",
    "timestamp_utc",
    "tz_offset",
    "parameters",
)
REJECT_SCHEMA = (
    "file_path string, member_path string, line_no bigint, reason string, detail string,"
    " survey_name string, survey_version string"
)

_ROW_KEYS = [*VERSION, "interview__id", "roster_level"]
_REJECT_COLUMNS = ["file_path", "member_path", "line_no", "reason", "detail"]


def extract_questionnaires(chunks: DataFrame) -> DataFrame:
    """Extract questionnaire documents with the schema of the ``questionnaires`` table."""
    documents = chunks.where(F.col("content") == archives.DOCUMENT)
    return documents.select(*VERSION, F.col("text").alias("document_json"))


def options(chunks: DataFrame) -> DataFrame:
    """Extract the workbooks' option lists with the ``answer_categories`` schema plus the version columns."""
    categories_id = F.regexp_extract(
        "member_path", archives.MEMBER_PATTERNS[archives.OPTIONS], 1
    )
    option_lists = chunks.where(F.col("content") == archives.OPTIONS)
    return option_lists.select(
        *VERSION, categories_id.alias("categories_id"), F.posexplode("rows")
    ).selectExpr(
        *VERSION,
        "categories_id",
        "pos + 1 AS row_position",
        "int(col[0]) AS option_code",
        "col[1] AS option_title",
    )


def parse_events(chunks: DataFrame) -> DataFrame:
    """Parse each event log line into a typed row."""
    indices_sql = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in EVENT_HEADER
    )
    indexed = _filter_and_repartition(chunks, archives.EVENTS).withColumn(
        "_places", F.expr(f"array({indices_sql})")
    )
    raw_columns = {
        name: F.expr(f"nullif(get(cells, _places[{i}]), '')")
        for i, name in enumerate(EVENT_HEADER)
    }
    typed_columns = {
        "interview__id": raw_columns["interview__id"],
        "event_order": cells.parse_integer(raw_columns["order"], "bigint"),
        "event": raw_columns["event"],
        "responsible": raw_columns["responsible"],
        "role": cells.parse_integer(raw_columns["role"]),
        "timestamp_utc": cells.iso_time(raw_columns["timestamp_utc"]),
        "tz_offset": raw_columns["tz_offset"],
        "parameters": raw_columns["parameters"],
    }
    reason = F.when(F.array_contains("_places", -1), "header").when(
        ~_matches_header_length(), "cells"
    )
    for required_column in ("interview__id", "event_order", "event", "timestamp_utc"):
        reason = reason.when(F.col(required_column).isNull(), required_column)
    lines = (
        _explode_lines(indexed).withColumns(typed_columns).withColumn("reason", reason)
    )
    return lines.select(*VERSION, *typed_columns, *_reject_context_columns())


def parse_answers(chunks: DataFrame) -> DataFrame:
    """Parse answer files into one row per line and question, with either ``cell`` or ``suffixes`` and ``parts``."""

    def split_column_name(column: Column) -> Column:
        name = column["name"]
        suffix = F.when(
            name.contains(SUFFIX_SEPARATOR),
            F.substring_index(name, SUFFIX_SEPARATOR, -1),
        )
        variable = F.coalesce(
            F.left(name, F.length(name) - F.length(suffix) - len(SUFFIX_SEPARATOR)),
            name,
        )
        return F.struct(
            variable.alias("variable"),
            suffix.alias("suffix"),
            column["place"].alias("place"),
        )

    column_groups = F.expr(
        "concat(transform(filter(_columns, c -> c.suffix IS NULL), c -> array(c)),"
        " transform(array_distinct(filter(_columns, c -> c.suffix IS NOT NULL).variable),"
        " v -> filter(_columns, c -> c.variable = v AND c.suffix IS NOT NULL)))"
    )
    rows = _answer_rows(
        chunks.withColumn(
            "_columns", F.transform(_answer_columns(), split_column_name)
        ),
        column_groups,
    )
    rows = rows.withColumn("reason", F.when(~_matches_header_length(), "cells"))
    is_scalar = F.expr("_own[0].suffix IS NULL")
    return (
        rows.withColumn(
            "_own", F.explode_outer(F.when(_matches_header_length(), F.col("_layout")))
        )
        .select(
            *_ROW_KEYS,
            F.expr("_own[0].variable AS variable_name"),
            F.when(is_scalar, F.expr("get(cells, _own[0].place)")).alias("cell"),
            F.when(~is_scalar, F.col("_own.suffix")).alias("suffixes"),
            F.when(
                ~is_scalar, F.expr("transform(_own, c -> get(cells, c.place))")
            ).alias("parts"),
            *_reject_context_columns(),
        )
        .where(~F.col("cell").eqNullSafe(""))
    )


def filter_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the rows parsed from valid lines, without deduplicating."""
    return parsed.where(F.col("reason").isNull()).drop(*_REJECT_COLUMNS)


def invalid(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their line number and first validation failure."""
    return parsed.where(F.col("reason").isNotNull()).select(*_REJECT_COLUMNS, *VERSION)


def union_rejects(
    file_catalog: DataFrame, unpacked: DataFrame, *parsed: DataFrame
) -> DataFrame:
    """Union the rejects for invalid lines, invalid file names, and unreadable archives and workbooks."""
    file_rejects = [
        exports.rejected_names(file_catalog),
        archives.rejected_files(unpacked),
    ]
    return staging.union([*map(invalid, parsed), *file_rejects])


def answer_cells(chunks: DataFrame) -> DataFrame:
    """Return one row per non-empty cell in the answer files, with ``is_number`` set for Stata numbers."""
    rows = _answer_rows(chunks, layout=_answer_columns()).where(
        _matches_header_length()
    )
    return (
        rows.withColumn("_at", F.explode("_layout"))
        .select(
            *_ROW_KEYS,
            "member_path",
            "row_no",
            F.col("_at.name").alias("column_name"),
            F.get("cells", "_at.place").alias("cell"),
            F.get("is_number", "_at.place").alias("is_number"),
        )
        .where(F.col("cell") != "")
    )


def answers(parsed: DataFrame, questions: DataFrame) -> DataFrame:
    """Build the prepared answer table from parsed answer files instead of wide tables."""
    long_answers = microdata.to_long_answers(
        microdata.parse_scalar_cells(filter_valid_rows(parsed), questions),
        microdata.parse_column_groups(
            filter_valid_rows(parsed).where(F.col("cell").isNull()), questions
        ),
    )
    return long_answers.distinct()


def _filter_and_repartition(chunks: DataFrame, content_type: str) -> DataFrame:
    """Filter chunks by content type and repartition them so that a large archive is parsed in parallel."""
    filtered = chunks.where(F.col("content") == content_type)
    return staging.spread(filtered, ["file_path", "member_path", "first_row"])


def _explode_lines(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per text line or Stata observation, with ``row_no`` and ``cells``."""
    rows = F.coalesce(
        "rows", F.transform(F.split("text", "\n"), lambda line: F.split(line, "\t"))
    )
    lines = chunks.select("*", F.posexplode(rows).alias("_place", "cells"))
    return lines.withColumn("row_no", F.col("first_row") + F.col("_place"))


def _matches_header_length() -> Column:
    return F.array_size("cells") == F.array_size("header")


def _reject_context_columns() -> list[Column]:
    """Return columns for an invalid line's location and content. They are null for valid lines to save space."""
    derived = {"line_no": F.col("row_no") + 1, "detail": F.array_join("cells", "\t")}
    return [
        F.when(F.col("reason").isNotNull(), derived.get(name, F.col(name))).alias(name)
        for name in _REJECT_COLUMNS
    ]


def _header_columns() -> Column:
    """Return the header as structs of ``name`` and ``place`` (column index), excluding system columns."""
    columns = F.expr(
        "transform(header, (name, place) -> named_struct('name', name, 'place', place))"
    )
    return F.filter(columns, lambda column: ~column["name"].isin(*SYSTEM_COLUMNS))


def _answer_columns() -> Column:
    return F.filter(
        _header_columns(), lambda column: ~column["name"].endswith(ID_SUFFIX)
    )


def _answer_rows(chunks: DataFrame, layout: Column) -> DataFrame:
    """Return the lines of the answer files with their key columns and their chunk's ``_layout``."""
    roster_ids = F.filter(
        _header_columns(),
        lambda c: c["name"].endswith(ID_SUFFIX) & (c["name"] != "interview__id"),
    )
    indexed = _filter_and_repartition(chunks, archives.ANSWERS).withColumns(
        {
            "_layout": layout,
            "_roster_ids": roster_ids["place"],
            "_interview": F.expr("int(array_position(header, 'interview__id')) - 1"),
        }
    )
    key_columns = {
        "interview__id": F.get("cells", "_interview"),
        "roster_level": F.expr(
            "array_join(transform(_roster_ids, id -> get(cells, id)), ',')"
        ),
    }
    return _explode_lines(indexed).withColumns(key_columns)
