"""Check the scoring rules against hand-computed results on small synthetic datasets."""

import math
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldaudit import Settings
from fieldaudit.functions.answers import MULTI_SELECT
from fieldaudit.keys import UNIT
from fieldaudit.operators.profiles import column_usability
from fieldaudit.plans import anomalies, locations, units
from fieldaudit.plans.checks import CheckRun
from fieldaudit.plans.fieldwork import Fieldwork
from fieldaudit.plans.matrices import FeatureMatrices
from fieldaudit.queries import features, inputs, scores
from tests import made_up
from tests.support import to_spark


def answers(question: str = "q", responsible: str = "ana", **columns) -> pd.DataFrame:
    """Build the items for one question, using the row index as the interview ID."""
    items = pd.DataFrame(columns).assign(
        survey_name="s", variable_name=question, responsible=responsible
    )
    return items.assign(interview__id=items.index.astype(str), roster_level="")


@pytest.fixture
def scored(spark, monkeypatch):
    """Return a function that runs a score query on the given items, plus one unit with no items."""

    def run_query(query, *question_dfs: pd.DataFrame) -> list:
        items = pd.concat(question_dfs)
        all_units = pd.concat(
            [items[UNIT], pd.DataFrame([("none", "s", "idle")], columns=UNIT)]
        ).drop_duplicates()
        monkeypatch.setattr(
            inputs,
            "items_and_units",
            lambda *_: (to_spark(spark, items), to_spark(spark, all_units)),
        )
        return query(spark, "").collect()

    return run_query


def test_early_hour_is_not_flagged_when_as_frequent_as_most_common_inlier(scored):
    # Hours 3, 23 and 5 have tail probabilities of 1%, 2% and 8%. Their 10 items fit within the 11% contamination rate.
    hours = (
        [3.0, 23.0, 23.0]
        + [5.0] * 7
        + [8 + step / 2 for step in range(14) for _ in range(6)][1:]
        + [20.0] * 7
    )
    flag_rates = {
        row[1]: row[-1]
        for row in scored(scores.score_answer_hour, answers(answer_hour=hours))
    }
    assert {
        interview_id: rate for interview_id, rate in flag_rates.items() if rate != 0
    } == {"0": 1, "1": 1, "2": 1, "none": None}


def test_selection_outlier_rate_counts_only_eligible_multi_selects(scored):
    selection_ratios = [0.1, 1.0] + [0.5] * 99
    rows = scored(
        scores.score_answer_selected,
        answers("assessed", answer_selected=selection_ratios),
        answers("reversed", answer_selected=selection_ratios[::-1]),
        answers("one too few", answer_selected=selection_ratios[:100]),
        answers("two values", answer_selected=[0.1] + [0.5] * 100),
    )
    outlier_rates = {row[1]: row[3:] for row in rows if row[3:] != (0, 0)}
    assert outlier_rates == {
        "0": (0.5, 0),
        "1": (0, 0.5),
        "99": (0, 0.5),
        "100": (0.5, 0),
    }


def test_fast_answer_rate_uses_all_items_and_breaks_ties_by_interview_id(scored):
    eligible = answers(answer_duration=[9.0] * 50 + [1.0, 99.0] + [9.0] * 49)
    rows = scored(
        scores.fastest_interviews, eligible, answers("rare", answer_duration=[0.0] * 60)
    )
    top_ranked = [
        (row.speed_rank, row.interview__id, row[-1]) for row in sorted(rows)[:4]
    ]
    assert top_ranked == [(1, "50", 0.5), (2, "0", 0), (3, "1", 0), (4, "10", 0)]
    assert len(rows) == 20


def test_removals_in_small_groups_are_unflagged_but_count_in_denominator(spark):
    groups = [
        answers(answer_removed=[9] + [1] * 100),
        answers("small", answer_removed=[9] + [1] * 99),
    ]
    removals = to_spark(spark, pd.concat(groups))
    run = CheckRun({"removals": removals}, Settings(["answer_removed"]))
    flagged_df = run.add_scores(removals.select(*UNIT).distinct()).where(
        "s__answer_removed > 0"
    )
    assert flagged_df.collect() == [("0", "s", "ana", 0.5)]


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (scores.score_single_question, "option_code"),
        (scores.score_answer_position, "answer_position"),
    ],
)
def test_null_entropy_counts_as_unflagged_only_when_null_for_all_interviewers(
    scored, query, column
):
    choices = {
        "ana": [1, 2, 3] * 12,
        "ben": [1, 2, 3] * 12,
        "dull": [1] * 30,
        "new": [1] * 29,
    }
    eligible = [
        answers("assessed", name, **{column: values})
        for name, values in choices.items()
    ]
    ineligible = [
        answers("gated", name, **{column: values[:5]})
        for name, values in choices.items()
    ]
    actual = {row[1]: row[2:] for row in scored(query, *eligible, *ineligible)}
    assert actual == {
        "ana": (2, 0),
        "ben": (2, 0),
        "dull": (2, 0.5),
        "new": (1, 0),
        "idle": (0, 0),
    }


def test_multi_selects_with_null_entropy_are_excluded(scored):
    selections = {
        "ana": [["1", "2"]] * 38,
        "ben": [["1"], ["2"]] * 19,
        "dull": [["1"]] * 15,
        "new": [["1"]] * 9,
    }
    eligible = [
        answers("exactly 100", name, value_list=values, node_type=MULTI_SELECT)
        for name, values in selections.items()
    ]
    ineligible = [items[1:].assign(variable_name="gated") for items in eligible]
    actual = {
        row[1]: row[2:]
        for row in scored(scores.score_multi_option, *eligible, *ineligible)
    }
    assert actual == {
        "ana": (1, 0),
        "ben": (1, 0),
        "dull": (1, 1),
        "new": (0, 0),
        "idle": (0, 0),
    }


def test_digit_flags_are_weighted_by_item_count(scored):
    typical_values = [1.0, 20.0, 3000.0] * 30
    responses = {
        "ana": typical_values,
        "ben": typical_values,
        "cy": typical_values,
        "odd": [9.0] * 50 + [0.0] * 10,
        "new": [9.0] * 49,
    }
    question_dfs = [
        answers("wide", name, value_num=values) for name, values in responses.items()
    ]
    question_dfs += [
        answers("narrow", name, value_num=[5.0] * 20) for name in ("odd", "new")
    ]
    digit_dfs = [
        items.assign(first_digit=[int(str(value)[0]) for value in items.value_num])
        for items in question_dfs
    ]
    actual = {row[1]: row[2:] for row in scored(scores.score_first_digit, *digit_dfs)}
    assert actual == {
        "ana": (90, 0),
        "ben": (90, 0),
        "cy": (90, 0),
        "odd": (80, 0.75),
        "new": (20, 0),
        "idle": (0, 0),
    }


def test_digit_frequencies_exclude_zeros_and_require_fifty_digits(spark):
    numeric_strings = ["-17.5"] * 30 + ["20"] * 20 + ["0.5", "0"]
    items = answers(
        value_text=numeric_strings, numeric_response=list(map(float, numeric_strings))
    )
    items["first_digit"] = [1] * 30 + [2] * 20 + [0] * 2
    rows = anomalies.digit_distribution(to_spark(spark, items)).collect()
    observed_digits = sorted(row[3:] for row in rows if row.n_items)
    assert len(rows) == 18 and observed_digits == [
        ("first", 1, 30, 0.6),
        ("first", 2, 20, 0.4),
        ("last", 7, 30, None),
    ]


def test_each_contamination_level_flags_expected_fraction_from_both_tails(spark):
    items = to_spark(
        spark, answers(answer_duration=[float(seconds) for seconds in range(200)])
    )
    sweep_df = anomalies.contamination_sweep(items, "answer_duration", [1, 10])
    counts = sweep_df.select(
        "contamination_percent", "n_items", "n_lower", "n_upper", "n_interviews"
    )
    assert sorted(counts.collect()) == [(1, 200, 1, 1, 2), (10, 200, 10, 10, 20)]


def test_extreme_distance_threshold_exceeds_third_quartile_and_ignores_zero_coordinates(
    spark,
):
    # Distances from the median point are 0, 1, 1, 2 and 9 steps, so the threshold is 2 + 3.5 * (2 - 1).
    items = answers(
        latitude=[45 + step / 1000 for step in (-2, -1, 0, 1, 9)] + [0],
        longitude=0.0,
        accuracy=1.0,
    )
    rows = sorted(
        locations.with_extreme_flags(
            locations.GpsPoints.of(to_spark(spark, items))
        ).collect()
    )
    assert [row.is_extreme for row in rows] == [False] * 4 + [True] * 2 and rows[
        5
    ].threshold_km is None
    assert rows[0].threshold_km == pytest.approx(
        5.5 * 6371 * math.radians(0.001), rel=1e-6
    )


def test_matrix_drops_sparse_and_low_cardinality_columns_but_keeps_rows(spark):
    values_by_column = {
        "kept": [0, 1, 2, 2] * 25,
        "sparse": [0, 1, 2] * 33,
        "uniform": [0, 1] * 51,
    }
    items = to_spark(
        spark,
        pd.concat(
            answers(name, jump=values) for name, values in values_by_column.items()
        ),
    )
    pruned_df = FeatureMatrices.of(items, ["jump"]).table("s", "jump")
    assert pruned_df.columns[3:] == ["kept"] and (
        pruned_df.count(),
        pruned_df.dropna().count(),
    ) == (102, 100)
    unpruned_df = FeatureMatrices.of(items, ["jump"], drop_columns=False).table(
        "s", "jump"
    )
    usability = sorted(
        row[1:5]
        for row in column_usability(
            unpruned_df, list(values_by_column), ["responsible"]
        ).collect()
    )
    assert usability == [
        ("kept", 100, 3, True),
        ("sparse", 99, 3, False),
        ("uniform", 102, 2, False),
    ]


@pytest.fixture
def raw(spark, tmp_path, monkeypatch):
    """Create raw tables for two interviews. In the first, a language switch replaces the pause event."""
    rows = made_up.events() + made_up.events("i2", responsible="ben")[:3]
    rows[6]["event"] = "TranslationSwitched"
    tables = made_up.write_raw_tables(spark, tmp_path, rows)
    monkeypatch.setattr(inputs, "RawTables", lambda *_: tables)
    return tables


def test_feature_pivot_supports_filtering_on_another_feature(spark, raw):
    def pivot(**options) -> list:
        rows = features.feature_pivot(
            spark, "", "answer_duration", ["income", "age"], **options
        ).collect()
        return sorted(
            (row.interview__id, row.roster_level, row.income, row.age) for row in rows
        )

    assert pivot() == [
        ("i1", "", 50, None),
        ("i1", "1", None, 35),
        ("i2", "", 30, None),
    ]
    assert pivot(condition=F.col("answer_changed") > 0) == [("i1", "", 50, None)]


def test_translation_positions_and_interviewer_workloads(raw):
    fieldwork = Fieldwork.from_raw(raw, Settings(["translation_positions"]))
    assert {
        row.interview__id: row.translation_positions
        for row in fieldwork.units.collect()
    } == {"i1": [6 / 9], "i2": []}
    assert sorted(
        row[1:] for row in units.build_interviewer_table(fieldwork.events).collect()
    ) == [
        ("ana", 1, datetime(2024, 3, 1, 10), datetime(2024, 3, 1, 10, 50, 20)),
        ("ben", 1, datetime(2024, 3, 1, 10), datetime(2024, 3, 1, 10, 0, 40)),
    ]
