"""Queries on answer distributions, per question and per interviewer relative to their peers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldaudit.functions.answers import MULTI_SELECT, SINGLE_SELECT
from fieldaudit.functions.numbers import units_digit
from fieldaudit.keys import QUESTION
from fieldaudit.operators import groups, profiles, scaling, staging
from fieldaudit.plans import anomalies, interviewers
from fieldaudit.queries import inputs
from fieldaudit.queries.inputs import ITEM_KEYS

_INTERVIEWER_QUESTION_KEYS = [*QUESTION, "responsible"]
_VALUE_COLUMN = "value_num"


def variable_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Check which numeric questions meet the answer count, cardinality and range thresholds for scoring."""
    return profiles.check_group_eligibility(
        inputs.load_numeric_items(spark, folder), _VALUE_COLUMN, QUESTION
    )


def approx_variable_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each numeric question: answer count, range, and approximate distinct count and percentiles."""
    return profiles.sketch_profile(
        inputs.numeric_answers(spark, folder), _VALUE_COLUMN, QUESTION
    )


def single_answer_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute single-select answer entropy per interviewer and question, and flag unusually low values."""
    flags = interviewers.single_choice_flags(
        inputs.items(spark, folder, SINGLE_SELECT), "option_code"
    )
    return flags.select(
        *_INTERVIEWER_QUESTION_KEYS, "n_items", "n_values", "entropy", "is_flagged"
    )


def multi_answer_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute multi-select option entropy per interviewer and question, and flag unusually low values."""
    flags = interviewers.multi_choice_flags(inputs.items(spark, folder, MULTI_SELECT))
    return flags.select(
        *_INTERVIEWER_QUESTION_KEYS, "n_elements", "n_values", "entropy", "is_flagged"
    )


def digit_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative frequencies of first and last digits per interviewer and numeric question."""
    return anomalies.digit_distribution(inputs.load_numeric_items(spark, folder))


def digit_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Flag interviewers whose leading digits diverge from their peers', by Jensen-Shannon distance."""
    return _compute_digit_divergence(spark, folder, F.col("first_digit"))


def last_digit_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Flag interviewers whose units digits diverge from their peers', a sign of fabricated values."""
    return _compute_digit_divergence(spark, folder, units_digit(F.col("value_text")))


def scaled_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Apply five scaling methods to numeric answers to make them comparable across questions."""
    answers, question_groups = groups.checkpoint_and_size_groups(
        inputs.numeric_answers(spark, folder), QUESTION
    )
    answers = scaling.with_scales(answers, _VALUE_COLUMN, question_groups)
    return scaling.cap_at_quantile(
        answers, _VALUE_COLUMN, question_groups, "capped"
    ).select(
        *ITEM_KEYS,
        _VALUE_COLUMN,
        "standardized",
        "capped",
        "rescaled",
        "l1_share",
        "log_value"
    )


def winsorize_adaptive(spark: SparkSession, folder: str) -> DataFrame:
    """Winsorize numeric answers per question, adapting the limits so that some variation remains."""
    answers = inputs.per_question(
        inputs.numeric_answers(spark, folder), scaling.winsorize_adaptive, _VALUE_COLUMN
    )
    return answers.select(*ITEM_KEYS, _VALUE_COLUMN, "limit_percent", "winsorized")


def box_cox_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a Box-Cox transform to numeric answers, fitting lambda per question to reduce skewness."""
    answers = inputs.per_question(
        inputs.numeric_answers(spark, folder), scaling.box_cox, _VALUE_COLUMN
    )
    return answers.select(
        *ITEM_KEYS, _VALUE_COLUMN, "shifted", "fitted_lambda", "transformed"
    )


def _compute_digit_divergence(
    spark: SparkSession, folder: str, digit: Column
) -> DataFrame:
    items = inputs.load_numeric_items(spark, folder).select(
        *_INTERVIEWER_QUESTION_KEYS, _VALUE_COLUMN, digit.alias("digit")
    )
    flags = interviewers.digit_flags(staging.checkpoint(items), "digit").where(
        "is_assessed"
    )
    return flags.select(
        *_INTERVIEWER_QUESTION_KEYS, "n_items", "n_digits", "js_distance", "is_flagged"
    )
