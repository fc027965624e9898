"""Flatten questionnaire documents into one row per node, with each question's options."""

import json
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldaudit.keys import VERSION
from fieldaudit.operators import staging

INTERVIEWER_SCOPE = 0
_TITLE_SEPARATOR = " > "

# Node fields extracted as columns: (column name, JSON key, data type).
_NODE_FIELDS = (
    ("node_type", "$type", "string"),
    ("variable_name", "VariableName", "string"),
    ("title", "Title", "string"),
    ("question_text", "QuestionText", "string"),
    ("question_scope", "QuestionScope", "int"),
    ("is_roster", "IsRoster", "boolean"),
    ("is_integer", "IsInteger", "boolean"),
    ("yes_no_view", "YesNoView", "boolean"),
    ("is_filtered_combobox", "IsFilteredCombobox", "boolean"),
    ("cascade_from_question_id", "CascadeFromQuestionId", "string"),
    ("categories_id", "CategoriesId", "string"),
    ("linked_to_roster_id", "LinkedToRosterId", "string"),
    ("linked_to_question_id", "LinkedToQuestionId", "string"),
    ("own_answers", "Answers", "array<struct<AnswerValue: string>>"),
)


def flatten_documents(questionnaires: DataFrame) -> DataFrame:
    """Flatten each ``document_json`` into one row per typed node. Invalid JSON produces no rows.

    ``qnr_seq`` is the node's zero-based pre-order index. ``question_sequence`` numbers the
    interviewer's questions from 1, and ``parents`` is the path of section titles. ``node_json``
    holds all fields of the node except its children.
    """
    parse_udf = F.arrow_udf(
        _parse_documents, "array<struct<parents: string, node_json: string>>"
    )
    node_schema = ", ".join(
        f"`{json_key}` {data_type}" for _, json_key, data_type in _NODE_FIELDS
    )
    nodes = (
        questionnaires.select(
            *VERSION, F.posexplode(parse_udf("document_json")).alias("qnr_seq", "_row")
        )
        .withColumn("_node", F.from_json("_row.node_json", node_schema))
        .selectExpr(
            *VERSION,
            "qnr_seq",
            "_row.*",
            *(f"_node.`{json_key}` AS {name}" for name, json_key, _ in _NODE_FIELDS),
        )
    )
    is_interviewer_question = F.col("question_scope") == INTERVIEWER_SCOPE
    running_count = F.count_if(is_interviewer_question).over(
        Window.partitionBy(*VERSION).orderBy("qnr_seq")
    )
    return nodes.withColumns(
        {
            "question_sequence": F.when(is_interviewer_question, running_count).cast(
                "int"
            ),
            "parent_titles": F.split("parents", _TITLE_SEPARATOR),
            "is_linked": F.coalesce(
                "linked_to_roster_id", "linked_to_question_id"
            ).isNotNull(),
        }
    )


def add_answer_options(
    nodes: DataFrame, *category_tables: DataFrame | None
) -> DataFrame:
    """Add each node's option codes as ``answer_sequence`` and their count as ``n_answers``.

    If a node references a shared option list, the first category table containing it overrides the node's
    inline answers. Tables with survey and version columns define separate lists for each version.
    """
    sorted_options = F.sort_array(
        F.collect_list(F.struct("row_position", "option_code"))
    )
    shared_columns = []
    for table in (table for table in category_tables if table is not None):
        shared_columns.append(f"_shared_{len(shared_columns)}")
        join_keys = [
            "categories_id",
            *(name for name in VERSION if name in table.columns),
        ]
        nodes = nodes.join(
            table.groupBy(*join_keys).agg(
                sorted_options["option_code"].alias(shared_columns[-1])
            ),
            join_keys,
            "left",
        )
    inline_codes = F.when(
        F.array_size("own_answers") > 0, F.col("own_answers.AnswerValue")
    ).try_cast("array<int>")
    return (
        nodes.withColumn("answer_sequence", F.coalesce(*shared_columns, inline_codes))
        .withColumn("n_answers", F.array_size("answer_sequence"))
        .drop("own_answers", *shared_columns)
    )


def build_question_lookup(nodes: DataFrame) -> DataFrame:
    """Build a lookup of named nodes, without the large text columns, for joining to events and answers."""
    named = nodes.where(F.col("variable_name") != "")
    return staging.prepare_lookup(
        named.drop("node_json", "question_text", "title", "parents", "parent_titles"),
        nodes,
    )


def _parse_documents(documents: pa.Array) -> pa.Array:
    row_type = pa.struct([("parents", pa.string()), ("node_json", pa.string())])
    return pa.array(
        [list(_iter_typed_nodes(text)) for text in documents.to_pylist()],
        pa.list_(row_type),
    )


def _iter_typed_nodes(document: str | None) -> Iterator[tuple[str, str]]:
    try:
        root = json.loads(document or "")
    except (ValueError, RecursionError):
        return
    stack = [(child, ()) for child in reversed(_pop_children(root))]
    while stack:
        node, parent_titles = stack.pop()
        title_path = (*parent_titles, str(node.get("Title") or ""))
        stack.extend((child, title_path) for child in reversed(_pop_children(node)))
        if "$type" in node:
            parents = _TITLE_SEPARATOR.join(parent_titles).lstrip(_TITLE_SEPARATOR)
            # JSON can encode unpaired surrogates, which are not valid in Arrow strings.
            yield parents.encode(errors="replace").decode(), json.dumps(node)


def _pop_children(node: Any) -> list[dict[str, Any]]:
    children = node.pop("Children", None) if isinstance(node, dict) else None
    if not isinstance(children, list):
        return []
    return [child for child in children if isinstance(child, dict)]
