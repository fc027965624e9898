"""Unpivot wide answer tables into one long table with typed values.

There are two steps. Melting needs only the column names and produces *cells*: one row per column
without ``__``, with its text in ``cell``, and one row per group of ``<variable>__<suffix>`` columns,
with ``suffixes`` and ``parts`` in column order. Parsing then joins the cells to the questionnaire for
their version. No schema is fixed in advance, so a column's definition can differ between versions.

Disabled questions produce no row. Enabled questions with no answer are flagged ``is_unanswered``.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.functions import answers, cells, texts
from fieldaudit.keys import ITEM, VERSION
from fieldaudit.operators import staging

# Metadata columns added by the export.
SYSTEM_COLUMNS = (
    "interview__key",
    "sssys_irnd",
    "has__errors",
    "interview__status",
    "assignment__id",
)
SUFFIX_SEPARATOR = "__"
ID_SUFFIX = "__id"

_COMPOUND_TYPES = (answers.MULTI_SELECT, answers.TEXT_LIST, answers.GPS)
_GPS_NUMERIC_FIELDS = ("latitude", "longitude", "accuracy", "altitude")
_COMMON_COLUMNS = [*ITEM, "survey_version", "node_type", "qnr_seq", "n_answers"]
_VALUE_TYPES = {
    "value_text": "string",
    "value_num": "double",
    "value_list": "array<string>",
    **dict.fromkeys(_GPS_NUMERIC_FIELDS, "double"),
    "captured_at": "timestamp_ntz",
}


def pack_cells(table: DataFrame) -> DataFrame:
    """Pack answer columns into delimited strings for a shuffle, where per-column overhead outweighs most values.

    Scalar columns and column groups are packed separately so that either can be read on its own.
    """
    groups = _group_answer_columns(table)
    packed_columns = (
        F.array_join(
            F.transform(F.array(*map(_quote_identifier, names)), texts.escaped),
            texts.SEPARATOR,
        ).alias(group)
        for group, names in groups.items()
    )
    answer_columns = set(_answer_columns(table))
    return table.select(
        *(
            _quote_identifier(name)
            for name in table.columns
            if name not in answer_columns
        ),
        *packed_columns,
    )


def unpack_cells(packed: DataFrame, table: DataFrame) -> DataFrame:
    """Restore the original columns of ``table`` from the output of :func:`pack_cells`."""
    groups = _group_answer_columns(table)
    arrays = {
        group: F.transform(F.split(group, texts.SEPARATOR), texts.unescaped)
        for group in groups
    }
    cell_exprs = {
        name: f"{group}[{index}]"
        for group, names in groups.items()
        for index, name in enumerate(names)
    }
    columns = (
        f"{cell_exprs.get(name, _quote_identifier(name))} AS {_quote_identifier(name)}"
        for name in table.columns
    )
    return packed.withColumns(arrays).selectExpr(*columns)


def melt_scalar_columns(tables: Iterable[DataFrame]) -> DataFrame:
    """Melt the columns that each hold a complete answer."""

    def melt(table: DataFrame) -> DataFrame:
        names = [
            name for name in _answer_columns(table) if SUFFIX_SEPARATOR not in name
        ]
        struct_exprs = [
            f"struct({_quote_literal(name)}, {_quote_identifier(name)} AS cell)"
            for name in names
        ]
        return _melt(table, names, struct_exprs, "variable_name: string, cell: string")

    return staging.union(melt(table) for table in tables)


def melt_column_groups(tables: Iterable[DataFrame]) -> DataFrame:
    """Melt the groups of columns that together hold one answer."""

    def melt(table: DataFrame) -> DataFrame:
        column_groups = defaultdict(dict)
        names = [name for name in _answer_columns(table) if SUFFIX_SEPARATOR in name]
        for name in names:
            variable, _, suffix = name.rpartition(SUFFIX_SEPARATOR)
            column_groups[variable][_quote_literal(suffix)] = _quote_identifier(name)
        struct_exprs = [
            f"struct({_quote_literal(variable)}, array({', '.join(parts)}), array({', '.join(parts.values())}))"
            for variable, parts in column_groups.items()
        ]
        fields = "variable_name: string, suffixes: array<string>, parts: array<string>"
        return _melt(table, names, struct_exprs, fields)

    return staging.union(melt(table) for table in tables)


def parse_scalar_cells(melted: DataFrame, questions: DataFrame) -> DataFrame:
    """Parse scalar answers into ``value_text``, plus ``value_num`` for numbers and single-select codes."""
    cell = F.col("cell")
    node_type = F.col("node_type")
    text = F.when(~cells.is_sentinel(cell), cell)
    is_number = node_type.isin(answers.NUMERIC, answers.SINGLE_SELECT)
    return (
        _join_questions(melted.where(cell != ""), questions, "left")
        .where(node_type.isNull() | ~node_type.isin(*_COMPOUND_TYPES))
        .select(
            *_COMMON_COLUMNS,
            cells.is_sentinel(cell).alias("is_unanswered"),
            text.alias("value_text"),
            F.when(is_number, cells.plain_number(text)).alias("value_num"),
        )
    )


def parse_column_groups(melted: DataFrame, questions: DataFrame) -> DataFrame:
    """Parse multi-column answers into a ``value_list`` of entries or selected codes, or into GPS fields."""
    node_type = F.col("node_type")
    is_gps = node_type == answers.GPS
    is_linked = (node_type == answers.MULTI_SELECT) & F.col("is_linked")
    is_coded = (node_type == answers.MULTI_SELECT) & ~F.col("is_linked")

    def is_entry(part: Column, index: Column) -> Column:
        return cells.has_content(part) & (
            is_gps | F.get("suffixes", index).rlike(r"\A[0-9]+\z")
        )

    entries = F.when(is_coded, _selected_codes()).otherwise(F.filter("parts", is_entry))
    has_entries = F.array_size("_entries") > 0

    def get_gps_part(index: int) -> Column:
        part = F.get("parts", index)
        return F.when(is_gps & ~cells.is_sentinel(part), part)

    gps_columns = {
        name: cells.plain_number(get_gps_part(i))
        for i, name in enumerate(_GPS_NUMERIC_FIELDS)
    }
    return (
        _join_questions(
            melted, questions.where(node_type.isin(*_COMPOUND_TYPES)), "inner"
        )
        .withColumn("_entries", entries)
        .where(has_entries | (is_linked & F.exists("parts", cells.is_sentinel)))
        .select(
            *_COMMON_COLUMNS,
            "is_linked",
            (~has_entries).alias("is_unanswered"),
            F.when(has_entries & ~is_gps, F.col("_entries")).alias("value_list"),
            *staging.alias_columns(**gps_columns),
            cells.parse_timestamp_seconds(get_gps_part(len(_GPS_NUMERIC_FIELDS))).alias(
                "captured_at"
            ),
        )
    )


def to_long_answers(*parsed_cells: DataFrame) -> DataFrame:
    """Union parsed cells into the prepared answer table. Value columns that don't apply are null."""
    df = staging.union(parsed_cells).drop("is_linked")
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in _VALUE_TYPES.items()
        if name not in df.columns
    }
    return df.withColumns(missing_columns)


def prepare_answers(
    tables: Sequence[DataFrame], questions: DataFrame, node_types: Collection[str] = ()
) -> DataFrame:
    """Build the prepared answer table from wide tables of any roster level and version.

    If ``node_types`` is given, return only answers of those types and prune columns that can't contain them.
    """
    compound_flags = [name in _COMPOUND_TYPES for name in node_types]
    parsed_cells = []
    if not node_types or not all(compound_flags):
        parsed_cells.append(parse_scalar_cells(melt_scalar_columns(tables), questions))
    if not node_types or any(compound_flags):
        parsed_cells.append(parse_column_groups(melt_column_groups(tables), questions))
    type_filter = F.col("node_type").isin(*node_types) if node_types else F.lit(True)
    return to_long_answers(*(df.where(type_filter) for df in parsed_cells))


def _answer_columns(table: DataFrame) -> list[str]:
    excluded = {*SYSTEM_COLUMNS, *VERSION}
    return [
        name
        for name in table.columns
        if name not in excluded and not name.endswith(ID_SUFFIX)
    ]


def _group_answer_columns(table: DataFrame) -> dict[str, list[str]]:
    groups = defaultdict(list)
    for name in _answer_columns(table):
        groups["_families" if SUFFIX_SEPARATOR in name else "_singles"].append(name)
    return groups


def _melt(
    table: DataFrame, columns: Sequence[str], struct_exprs: Sequence[str], fields: str
) -> DataFrame:
    excluded = {*SYSTEM_COLUMNS, "interview__id"}
    roster_ids = [
        name
        for name in table.columns
        if name.endswith(ID_SUFFIX) and name not in excluded
    ]
    # Deduplicate before melting, while there are fewer rows.
    deduplicated = table.selectExpr(
        *VERSION, "interview__id", *map(_quote_identifier, [*roster_ids, *columns])
    ).distinct()
    melted = deduplicated.selectExpr(
        *VERSION,
        "interview__id",
        f"concat_ws({', '.join([_quote_literal(','), *map(_quote_identifier, roster_ids)])}) AS roster_level",
        f"inline(CAST(array({', '.join(struct_exprs)}) AS array<struct<{fields}>>))",
    )
    return melted if columns else melted.limit(0)


def _join_questions(melted: DataFrame, questions: DataFrame, how: str) -> DataFrame:
    join_keys = [*VERSION, "variable_name"]
    return melted.join(
        questions.select(*join_keys, "node_type", "qnr_seq", "n_answers", "is_linked"),
        join_keys,
        how,
    )


def _selected_codes() -> Column:
    """Return the option codes whose indicator is positive. A suffix like ``n5`` encodes -5."""

    def parse_selected_code(suffix: Column, indicator: Column) -> Column:
        return F.when(
            cells.plain_number(indicator) > 0,
            cells.parse_integer(F.translate(suffix, "n", "-")),
        )

    return F.array_compact(F.zip_with("suffixes", "parts", parse_selected_code)).cast(
        "array<string>"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
