"""Queries that detect outliers among the answers or durations of each question."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldaudit.keys import QUESTION
from fieldaudit.operators import ecod, fences, profiles, scaling, staging, thresholds
from fieldaudit.plans import anomalies
from fieldaudit.plans.checks import CheckRun
from fieldaudit.queries import inputs
from fieldaudit.queries.events import item_durations
from fieldaudit.queries.inputs import INTERVIEW_KEYS, ITEM_KEYS
from fieldaudit.settings import AUTO, Settings

_VALUE_COLUMN = "value_num"
_DURATION_COLUMN = "answer_duration"


def ecod_outliers(
    spark: SparkSession, folder: str, contamination: float = 0.1
) -> DataFrame:
    """Flag lower- and upper-tail outliers among each question's numeric answers using ECOD."""
    flagged = inputs.per_question(
        inputs.numeric_answers(spark, folder),
        ecod.ecod_outliers,
        _VALUE_COLUMN,
        contamination,
    )
    return flagged.select(
        *ITEM_KEYS, _VALUE_COLUMN, "ecod_score", "is_outlier", "is_lower", "is_upper"
    )


def auto_threshold_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag numeric answers whose scaled ECOD score exceeds a threshold derived from the scores."""
    scored = ecod.ecod_scores(
        staging.checkpoint(inputs.numeric_answers(spark, folder)),
        _VALUE_COLUMN,
        QUESTION,
    )
    scaled = scaling.rescale(scored, "ecod_score", QUESTION, "scaled_score", top=1)
    flagged = thresholds.flag_scores(
        scaled, "scaled_score", QUESTION, AUTO, ["interview__id", "roster_level"]
    )
    return flagged.select(*ITEM_KEYS, "scaled_score", "threshold", "is_outlier")


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag numeric answers outside the IQR fences or below a second lower fence computed from the inliers."""
    flagged = inputs.per_question(
        inputs.numeric_answers(spark, folder),
        fences.two_pass_iqr_outliers,
        _VALUE_COLUMN,
    )
    return flagged.select(
        *ITEM_KEYS,
        _VALUE_COLUMN,
        "lower_fence",
        "upper_fence",
        "is_lower",
        "is_upper",
        "second_lower_fence",
        "is_two_pass_outlier",
    )


def zscore_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag numeric answers more than 2.5 standard deviations from their question's mean."""
    flagged = inputs.per_question(
        inputs.numeric_answers(spark, folder), fences.zscore_outliers, _VALUE_COLUMN
    )
    limits = (
        F.bround(limit, 2).alias(limit) for limit in ("lower_limit", "upper_limit")
    )
    return flagged.select(*ITEM_KEYS, _VALUE_COLUMN, *limits, "is_lower", "is_upper")


def magnitude_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag numeric answers with a rare or extreme order of magnitude, such as those with extra zeros."""
    flagged = inputs.per_question(
        inputs.numeric_answers(spark, folder), fences.magnitude_outliers, _VALUE_COLUMN
    )
    return flagged.select(
        *ITEM_KEYS,
        _VALUE_COLUMN,
        "magnitude",
        "usual_magnitude",
        "is_far",
        "is_rare",
        "is_outlier",
    )


def duration_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Cap implausibly long answer durations to exclude idle time."""
    capped = inputs.per_question(
        _load_durations(spark, folder), fences.cap_durations, _DURATION_COLUMN
    )
    return capped.select(
        *ITEM_KEYS, _DURATION_COLUMN, "is_extreme", "is_outlier", "capped_duration"
    )


def approx_duration_tails(
    spark: SparkSession, folder: str, tail_fraction: float = 0.05
) -> DataFrame:
    """Flag unusually fast and slow answers using quantile sketches instead of exact ranks."""
    return inputs.per_question(
        _load_durations(spark, folder), profiles.sketch_tail_shares, _DURATION_COLUMN
    ).select(
        *ITEM_KEYS,
        _DURATION_COLUMN,
        "share_at_most",
        "share_at_least",
        (F.col("share_at_most") <= tail_fraction).alias("is_fast"),
        (F.col("share_at_least") <= tail_fraction).alias("is_slow"),
    )


def consensus_unflag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag outliers per interviewer, then unflag values that other interviewers also report."""
    flagged = anomalies.interviewer_outliers(inputs.load_numeric_items(spark, folder))
    return flagged.select(
        *ITEM_KEYS, "responsible", "numeric_response", "was_flagged", "is_flagged"
    )


def interviewer_forest_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Count anomalies per interview and question using an isolation forest on value and interviewer."""
    anomaly_counts = anomalies.isolation_forest_anomalies(
        inputs.load_numeric_items(spark, folder)
    )
    return anomaly_counts.select(
        *INTERVIEW_KEYS, "variable_name", "n_items", "n_anomalies"
    )


def decimal_cof_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag outliers in each question's first two decimals using the connectivity-based outlier factor (COF)."""
    return _run_feature_check(spark, folder, "first_decimal", "cof_score")


def sequence_jump_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag outliers among the sequence jumps leading to each question using iNNE isolation scores."""
    return _run_feature_check(spark, folder, "sequence_jump", "inne_score")


def contamination_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the answers and interviews the duration check would flag at each of eight contamination levels."""
    return anomalies.contamination_sweep(
        inputs.load_items_with_feature(spark, folder, _DURATION_COLUMN),
        _DURATION_COLUMN,
    ).select(
        *QUESTION,
        "contamination_percent",
        "n_items",
        "n_lower",
        "n_upper",
        "n_interviews",
        F.col("lowest_normal").alias("shortest_normal"),
        F.col("highest_normal").alias("longest_normal"),
    )


def _load_durations(spark: SparkSession, folder: str) -> DataFrame:
    return item_durations(spark, folder).select(*ITEM_KEYS, _DURATION_COLUMN)


def _run_feature_check(
    spark: SparkSession, folder: str, feature: str, score_column: str
) -> DataFrame:
    check_run = CheckRun(
        {"items": inputs.load_items_with_feature(spark, folder, feature)},
        Settings([feature]),
    )
    return check_run.verdicts().select(
        "survey_name",
        F.col("question").alias("variable_name"),
        F.col("value").cast("int").alias(feature),
        F.col("weight").alias("n_items"),
        F.col("score").alias(score_column),
        "is_outlier",
    )
