"""Check one interview against hand-computed values, using duplicated and out-of-order input rows."""

import random

import pandas as pd
import pytest

from fieldaudit import Consent, Settings
from fieldaudit.operators import staging
from fieldaudit.plans.fieldwork import Fieldwork
from fieldaudit.plans.risk import behaviour_scores
from fieldaudit.settings import ALL_FEATURES
from fieldaudit.sources.questionnaire import flatten_documents, add_answer_options
from fieldaudit.sources.tables import RawTables, SchemaError
from tests import made_up
from tests.support import configured


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    rows = (
        made_up.events() * 3 + made_up.events("opened at once", event="OpenedByHQ")[:1]
    )
    rows += made_up.events("opened at once")[1:] + made_up.events("no role", role=None)
    random.Random(1).shuffle(rows)
    return made_up.write_raw_tables(spark, tmp_path_factory.mktemp("raw"), rows)


@pytest.mark.parametrize("rows_per_task", [1000, 2])
def test_features(spark, raw, rows_per_task):
    with configured(spark, {staging.ROWS_PER_TASK: rows_per_task}):
        fieldwork = Fieldwork.from_raw(
            raw, Settings(ALL_FEATURES, consent=Consent("consent", "1"))
        )
        items = {row.variable_name: row for row in fieldwork.items.collect()}
        (unit,) = fieldwork.units.collect()
    behaviour_features = {
        name: (
            item.answer_duration,
            item.answer_changed,
            item.sequence_jump,
            item.answer_hour,
        )
        for name, item in items.items()
    }
    assert behaviour_features == {
        "consent": (10, 0, None, 10.0),
        "income": (50, 1, 0, 10.0),
        "assets": (25, 1, 0, 10.0),
        "age": (35, 0, 2, 11.0),
        "water": (25, 1, -3, 10.5),
    }
    assert (
        items["income"].first_digit,
        items["income"].last_digit,
        items["income"].first_decimal,
    ) == (1, 0, 29)
    assert (
        items["age"].comment_count,
        items["age"].comment_length,
        items["age"].comment_duration,
    ) == (1, 6, 20)
    assert (items["assets"].answer_selected, items["water"].answer_position) == (
        0.5,
        0.5,
    )
    assert items["consent"].answer_position is None
    assert (unit.total_duration, unit.total_elapse, unit.time_changed) == (
        165,
        3020,
        -600,
    )
    assert (
        unit.pause_count,
        unit.pause_list,
        unit.number_answered,
        unit.days_from_start,
    ) == (1, [2880], 5, 0)


def test_interview_scores(raw):
    features = ["time_changed", "total_duration", "pause_duration", "pause_count"]
    (unit,) = behaviour_scores(Fieldwork.from_raw(raw, Settings(features))).collect()
    scores = {
        name: value for name, value in unit.asDict().items() if name.startswith("s__")
    }
    assert scores == {
        f"s__{name}": score for name, score in zip(features, [1, 1, 2880 / 3020, 0.2])
    }


def test_only_enabled_feature_columns_are_built(raw):
    fieldwork = Fieldwork.from_raw(raw, Settings(["answer_duration", "pause_list"]))
    assert ALL_FEATURES & {*fieldwork.items.columns, *fieldwork.units.columns} == {
        "answer_duration",
        "pause_list",
    }


def test_distinguishes_three_kinds_of_missing_answer(raw):
    rows = Fieldwork.from_raw(raw).answers.where("interview__id = 'i1'").collect()
    answers = {(row.variable_name, row.roster_level): row for row in rows}
    assert len(rows) == len(answers) == 10
    assert {key for key, row in answers.items() if row.is_unanswered} == {
        ("heads", ""),
        ("age", "2"),
    }
    assert answers["names", ""].value_list == [" Zoë ", "Bo"]
    assert answers["assets", ""].value_list == ["1", "-4"]
    gps_answer = answers["spot", ""]
    assert (
        gps_answer.latitude,
        gps_answer.longitude,
        gps_answer.accuracy,
        gps_answer.altitude,
        gps_answer.captured_at,
    ) == (None, 9.5, None, 12, None)


def test_flatten_documents_handles_deep_nesting_and_invalid_json(spark):
    nested_json = (
        '{"Children": [' * 150 + '{"$type": "Leaf", "CategoriesId": "c"}' + "]}" * 150
    )
    documents = {
        "plain": made_up.QUESTIONNAIRE_JSON,
        "deep": nested_json,
        "torn": made_up.QUESTIONNAIRE_JSON[:-9],
        "list": "[1]",
    }
    rows = [
        {"survey_name": "s", "survey_version": name, "document_json": text}
        for name, text in documents.items()
    ]
    options = [
        {"categories_id": "c", "row_position": position, "option_code": 9 - position}
        for position in (2, 1)
    ]
    flattened_df = flatten_documents(made_up.make_raw_df(spark, "questionnaires", rows))
    enriched_df = add_answer_options(
        flattened_df, made_up.make_raw_df(spark, "answer_categories", options)
    )
    nodes = {
        (node.survey_version, node.qnr_seq): node for node in enriched_df.collect()
    }
    assert set(nodes) == {("deep", 0), *(("plain", seq) for seq in range(10))}
    assert (nodes["deep", 0].parents, nodes["deep", 0].answer_sequence) == ("", [8, 7])
    assert (nodes["plain", 6].parents, nodes["plain", 6].question_sequence) == (
        "Home > People",
        6,
    )


def test_schema_error_lists_mismatched_and_missing_columns(spark, tmp_path):
    pd.DataFrame({"responsible": [1]}).to_parquet(tmp_path / "field_staff.parquet")
    with pytest.raises(
        SchemaError, match="responsible should be string but is bigint; team .* missing"
    ):
        RawTables(spark, str(tmp_path)).read("field_staff")
