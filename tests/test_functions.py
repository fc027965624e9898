"""Edge case tests for column expressions."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldaudit.functions import answers, cells, clock, numbers


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that applies a column function to rows of arguments and collects the results."""

    def run(column_fn, schema, rows):
        df = spark.createDataFrame(
            [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )
        return [
            row[0]
            for row in df.coalesce(1)
            .select(column_fn(*map(F.col, df.columns)))
            .collect()
        ]

    return run


def assert_cases(evaluate, column_fn, schema, cases):
    assert dict(zip(cases, evaluate(column_fn, schema, list(cases)))) == cases


def split(parameters):
    variable, rest = answers.split_off_variable(parameters)
    return F.array(variable, *answers.split_off_roster(rest))


def test_parameters_split_on_first_and_last_delimiter(evaluate):
    cases = {
        "rooms||3||": ["rooms", "3", ""],
        "kg||200||3,1": ["kg", "200", "3,1"],
        "age||2": ["age", "2", ""],
        "a||1|||": ["a", "1|", ""],
        "note||é||ü||4": ["note", "é||ü", "4"],
        "free text": ["free text", None, ""],
        "|||": ["", "|", ""],
        "": ["", None, ""],
        None: [None, None, ""],
    }
    assert_cases(evaluate, split, "p string", cases)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("|aé😀 ", max_size=9), min_size=100, max_size=200))
def test_parameter_splitting_matches_str_partition(evaluate, texts):
    def split_in_python(text):
        variable, first_sep, rest = text.partition("||")
        answer, last_sep, roster = rest.rpartition("||")
        return (
            [variable, answer, roster]
            if last_sep
            else [variable, rest if first_sep else None, ""]
        )

    assert evaluate(split, "p string", texts) == [
        split_in_python(text) for text in texts
    ]


def test_only_plain_decimal_strings_parse_as_numbers(evaluate):
    invalid_cases = dict.fromkeys(
        ["12,5", "NaN", "1e3", " 1", "1.", ".5", "+1", "1\n", "١٢", "", None]
    )
    assert_cases(
        evaluate,
        cells.plain_number,
        "c string",
        {"007": 7.0, "-1.50": -1.5, **invalid_cases},
    )


def test_invalid_timestamps_parse_as_null(evaluate):
    cases = {
        "2024-03-10T02:30:00.123": datetime(2024, 3, 10, 2, 30, 0, 123000),
        **dict.fromkeys(
            ["2024-02-30T08:00:00", "2024-03-04T24:00:00", "2024-03-04", "today"]
        ),
    }
    assert_cases(evaluate, cells.iso_time, "c string", cases)


def test_digits_are_extracted_from_decimal_string(evaluate):
    def extract_digits(column):
        extractors = (
            numbers.first_digit,
            numbers.last_digit,
            numbers.first_two_decimals,
        )
        return F.array(*(extract(column) for extract in extractors))

    cases = {
        "0.29": [0, None, 29],
        "-1.25": [1, None, 25],
        "3.5": [3, 3, 50],
        "0070": [7, 0, 0],
        "0.0005": [0, None, 0],
        "98765432109876543210987.659": [9, 7, 65],
    }
    assert_cases(evaluate, extract_digits, "n string", cases)


def test_magnitude_is_exact_at_powers_of_ten(evaluate):
    cases = {1000.0: 3, 999.9: 2, 0.001: -3, 0.0005: -4, 0.0: 0, -1e7: 7}
    assert_cases(evaluate, numbers.magnitude, "n double", cases)


def test_utc_offset_sign_applies_to_hours_and_minutes(evaluate):
    noon = datetime(2024, 3, 10, 12)
    cases = {
        "-03:30": datetime(2024, 3, 10, 8, 30),
        "-00:30": datetime(2024, 3, 10, 11, 30),
        "+12:00": datetime(2024, 3, 11),
        **dict.fromkeys(["3h", "3:00", "", None], noon),
    }
    assert_cases(
        evaluate,
        lambda offset: clock.to_local_time(clock.timestamp_ntz_literal(noon), offset),
        "o string",
        cases,
    )


def test_nearest_half_hour_rounds_ties_to_the_full_hour(evaluate):
    hours = {
        (10, 20): 10.5,
        (10, 50): 11.0,
        (10, 15): 10.0,
        (10, 45): 11.0,
        (23, 50): 0.0,
        (2, 30): 2.5,
    }
    cases = {datetime(2024, 3, 10, *time): hour for time, hour in hours.items()}
    cases[datetime(2024, 3, 10, 10, 15, 0, 1)] = 10.5
    assert_cases(evaluate, clock.nearest_half_hour, "t timestamp_ntz", cases)


def test_weeks_start_on_monday(evaluate):
    cases = {
        datetime(2024, 3, 10, 23, 59): date(2024, 3, 4),
        datetime(2024, 3, 11): date(2024, 3, 11),
    }
    assert_cases(
        evaluate,
        lambda time: clock.period_start(time, "week"),
        "t timestamp_ntz",
        cases,
    )


def test_list_counts_as_altered_only_when_an_element_is_removed(evaluate):
    cases = {
        ("3", "3.0", answers.NUMERIC, None): True,
        ("a|b", "b|a|c", answers.TEXT_LIST, None): False,
        ("a|", "a|b", answers.TEXT_LIST, None): True,
        ("1, 2", "2|1, 3", answers.MULTI_SELECT, False): False,
        ("1, 2", "1, 3", answers.MULTI_SELECT, False): True,
        ("1|", "1, 2|3", answers.MULTI_SELECT, True): False,
        ("1|2", "|1, 2", answers.MULTI_SELECT, True): True,
        ("1|2", "1, 2", answers.MULTI_SELECT, True): True,
        ("1", "2", answers.MULTI_SELECT, None): False,
    }
    assert_cases(
        evaluate,
        answers.is_alteration,
        "a string, b string, t string, grid boolean",
        cases,
    )


def test_option_position_rounds_half_to_even(evaluate):
    options = F.sequence(F.lit(1), F.lit(17))
    cases = {1.0: 0.0, 2.0: 0.062, 4.0: 0.188, 17.0: 1.0, 2.5: None, None: None}
    assert_cases(
        evaluate, lambda code: answers.option_position(code, options), "c double", cases
    )
