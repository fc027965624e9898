"""Queries for the individual unit and interviewer scores that feed into the combined risk."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldaudit.keys import INTERVIEWER, SURVEY, UNIT
from fieldaudit.operators import staging
from fieldaudit.plans import interviewers, risk
from fieldaudit.plans.checks import CheckRun
from fieldaudit.plans.items import count_answer_removals
from fieldaudit.plans.units import build_unit_table
from fieldaudit.queries import inputs
from fieldaudit.queries.inputs import ITEM_KEYS, UNIT_KEYS
from fieldaudit.settings import DEFAULT_FEATURES, Settings

_ITEM_SCORE_COLUMNS = (
    "s__answer_hour_set",
    "s__answer_changed",
    "s__answer_duration_lower",
    "s__answer_duration_upper",
    "s__answer_selected_lower",
    "s__answer_selected_upper",
    "s__first_decimal",
    "s__gps_proximity_counts",
    "s__gps_outlier",
    "s__gps_extreme_outlier",
    "s__sequence_jump",
)


def score_answer_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraction of each interview's answers that were set at unusual hours."""
    return _score_item_check(spark, folder, "answer_hour_set")


def score_answer_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraction of each interview's items that were changed unusually often."""
    return _score_item_check(spark, folder, "answer_changed")


def score_answer_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Among each interview's questions with answer removals, return the fraction with unusually many."""
    columns = [*UNIT, "survey_version", "event", "variable_name", "question_scope"]
    events = staging.stage_table(
        inputs.events(spark, folder).select(*columns), "events"
    )
    check_run = CheckRun(
        {"removals": count_answer_removals(events)}, Settings(["answer_removed"])
    )
    return check_run.add_scores(build_unit_table(events)).select(
        *UNIT_KEYS, "s__answer_removed"
    )


def score_answer_selected(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fractions of each interview's multi-selects with unusually few and unusually many selections."""
    return _score_item_check(spark, folder, "answer_selected")


def score_answer_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fractions of each interview's items answered unusually quickly and unusually slowly."""
    return _score_item_check(spark, folder, "answer_duration")


def score_first_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraction of each interview's decimal answers whose first two decimal digits are unusual."""
    return _score_item_check(spark, folder, "first_decimal")


def score_sequence_jump(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraction of each interview's items reached by an unusual jump in the question sequence."""
    count_exprs = {
        "n_items": F.count("s__sequence_jump"),
        "n_assessed": F.count_if("sequence_jump_assessed"),
    }
    return _score_item_check(spark, folder, "sequence_jump", **count_exprs)


def score_interview_level(spark: SparkSession, folder: str) -> DataFrame:
    """Score each interview on its durations, clock changes, pauses and answer counts."""
    features = [
        "time_changed",
        "total_duration",
        "days_from_start",
        "total_elapse",
        "pause_duration",
        "pause_count",
        "number_answered",
        "number_unanswered",
    ]
    return risk.behaviour_scores(
        inputs.fieldwork(spark, folder, Settings(features))
    ).select(
        *UNIT_KEYS,
        "s__time_changed",
        "s__total_duration",
        "s__days_from_start",
        F.col("s__total_elapse_lower").cast("int"),
        F.col("s__total_elapse_upper").cast("int"),
        "s__pause_duration",
        "s__pause_count",
        "s__number_answered",
        "s__number_unanswered",
    )


def item_score_table(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return each item with one column per flag, to show which questions to verify in a back-check."""
    items = staging.stage_table(
        inputs.fieldwork(spark, folder, settings).item_features(), "items"
    )
    scores = risk.item_scores(items, settings)
    return scores.select(
        *ITEM_KEYS,
        "responsible",
        *(name for name in _ITEM_SCORE_COLUMNS if name in scores.columns),
    )


def fastest_interviews(spark: SparkSession, folder: str, count: int = 20) -> DataFrame:
    """Return the top ``count`` units per survey by fraction of unusually fast answers."""
    score_column = "s__answer_duration_lower"
    # Spark also applies the rank limit before the shuffle, so no task sorts a whole survey.
    rank_window = Window.partitionBy(*SURVEY).orderBy(
        F.desc(score_column), "interview__id", "responsible"
    )
    return (
        score_answer_duration(spark, folder)
        .withColumn("speed_rank", F.row_number().over(rank_window))
        .where(F.col("speed_rank") <= count)
        .select(*SURVEY, "speed_rank", "interview__id", "responsible", score_column)
    )


def score_single_question(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraction of single-selects with unusually low answer variation, per interviewer."""
    return _score_pattern(spark, folder, "single_question", "n_variables")


def score_answer_position(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraction of single-selects with low variation in the selected position, per interviewer."""
    return _score_pattern(spark, folder, "answer_position", "n_variables")


def score_multi_option(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fraction of multi-selects with unusually low variation in selections, per interviewer."""
    return _score_pattern(spark, folder, "multi_option_question", "n_variables")


def score_first_digit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each interviewer's fraction of numeric answers on questions where their first digits are anomalous."""
    return _score_pattern(spark, folder, "first_digit", "n_items")


def interviewer_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return each interviewer's distance from their peers' answer patterns and the resulting risk weight."""
    patterns = DEFAULT_FEATURES.intersection(interviewers.PATTERNS)
    scores = interviewers.interviewer_scores(
        *inputs.items_and_units(spark, folder, *patterns), Settings()
    )
    return scores.select(*INTERVIEWER, "pca_score", "responsible_score")


def _score_item_check(
    spark: SparkSession, folder: str, feature: str, **count_exprs: Column
) -> DataFrame:
    items, units = inputs.items_and_units(spark, folder, feature)
    scores = CheckRun({"items": items}, Settings([feature])).add_scores(
        units, **count_exprs
    )
    return scores.select(*UNIT_KEYS, *count_exprs, *risk.get_score_columns(scores))


def _score_pattern(
    spark: SparkSession, folder: str, pattern: str, count_column: str
) -> DataFrame:
    items, units = inputs.items_and_units(spark, folder, pattern)
    scores = interviewers.join_interviewer_scores(
        units, [interviewers.pattern_score(items, pattern)]
    )
    return scores.withColumnRenamed("n_counted", count_column)
