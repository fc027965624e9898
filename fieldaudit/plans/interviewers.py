"""Score interviewers on answer patterns that only emerge across many interviews.

Fabricated answers tend to vary too little and favour certain digits. Each pattern is measured
per interviewer and question, and flagged when it deviates strongly from the peer median.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.functions import answers
from fieldaudit.functions.numbers import safe_divide, deterministic_sum
from fieldaudit.keys import INTERVIEWER, QUESTION, SURVEY
from fieldaudit.operators import groups, peers, staging
from fieldaudit.operators.histogram import with_quantiles
from fieldaudit.operators.pca import pca_scores
from fieldaudit.operators.profiles import check_group_eligibility
from fieldaudit.settings import Settings

PATTERNS = (
    "answer_position",
    "first_digit",
    "multi_option_question",
    "single_question",
)

# Flagging thresholds, as multiples of the peer median.
_LOW_ENTROPY_RATIO = 0.5
_HIGH_DISTANCE_RATIO = 1.5
# Minimum number of answers per distinct value for a reliable estimate of an interviewer's entropy.
_MIN_SINGLE_ANSWERS_PER_VALUE = 10
_MIN_MULTI_ANSWERS_PER_VALUE = 5
_MIN_DISTINCT_VALUES = 3


def single_choice_flags(
    items: DataFrame, column: str, min_items: int = 100
) -> DataFrame:
    """Compute ``entropy`` and ``is_flagged`` for a column, per question and interviewer."""
    is_assessed = (F.col("group_items") > min_items) & (
        F.col("n_values") >= _MIN_DISTINCT_VALUES
    )
    answered_items = items.where(F.col(column).isNotNull())
    return _flag_low_entropy(
        answered_items, F.array(column), _MIN_SINGLE_ANSWERS_PER_VALUE, is_assessed
    )


def multi_choice_flags(items: DataFrame, min_items: int = 100) -> DataFrame:
    """Compute ``entropy`` and ``is_flagged`` for selected options, per multi-select question and interviewer."""
    multi_select_items = items.where(F.col("node_type") == answers.MULTI_SELECT)
    is_assessed = F.col("group_items") >= min_items
    return _flag_low_entropy(
        multi_select_items,
        F.col("value_list"),
        _MIN_MULTI_ANSWERS_PER_VALUE,
        is_assessed,
    )


def digit_flags(
    items: DataFrame, digit_column: str = "first_digit", min_items: int = 100
) -> DataFrame:
    """Compute ``js_distance`` and ``is_flagged`` for a digit column, per numeric question and interviewer.

    ``is_assessed`` requires a question's values to span several orders of magnitude; otherwise the
    digit is just the answer itself.
    """
    numeric_items = items.where(F.col(digit_column).isNotNull())
    eligibility = check_group_eligibility(
        numeric_items, "value_num", QUESTION, min_items
    ).select(
        *QUESTION,
        (F.col("passes_frequency") & F.col("passes_magnitude")).alias("is_assessed"),
    )
    counts = peers.digit_counts(
        numeric_items, F.col(digit_column), [*QUESTION, "responsible"]
    )
    counts, question_keys = groups.checkpoint_and_size_groups(counts, QUESTION)
    distances = staging.attach(
        peers.digit_distances(counts, question_keys), eligibility, QUESTION, counts
    )
    distance = F.when(F.col("is_assessed"), F.col("js_distance"))
    return with_quantiles(
        distances, distance, question_keys, peer_median=0.5
    ).withColumn("is_flagged", distance > F.col("peer_median") * _HIGH_DISTANCE_RATIO)


def pattern_score(items: DataFrame, pattern: str, min_items: int = 100) -> DataFrame:
    """Compute each interviewer's flag rate for one of the :data:`PATTERNS` as ``s__<pattern>``.

    ``n_counted`` is the denominator: items for digits, questions otherwise. A question on which no
    interviewer could be assessed counts as unflagged, except for multi-selects, where it is excluded.
    """
    weight = F.col("n_items") if pattern == "first_digit" else F.lit(1)
    is_counted = F.col("is_flagged").isNotNull() | F.col("peer_median").isNull()
    if pattern == "first_digit":
        flags = digit_flags(items, pattern, min_items)
    elif pattern == "multi_option_question":
        flags = multi_choice_flags(items, min_items).dropna(subset="is_flagged")
    else:
        column = {
            "single_question": "option_code",
            "answer_position": "answer_position",
        }[pattern]
        flags = single_choice_flags(items, column, min_items)
    flagged_weight = F.sum(F.when(F.col("is_flagged"), weight).otherwise(0))
    return (
        flags.where(is_counted)
        .groupBy(*INTERVIEWER)
        .agg(
            F.sum(weight).alias("n_counted"),
            (flagged_weight / F.sum(weight)).alias(f"s__{pattern}"),
        )
    )


def join_interviewer_scores(units: DataFrame, scores: Sequence[DataFrame]) -> DataFrame:
    """Left-join the score tables to the distinct interviewers in ``units``, filling nulls with 0."""
    interviewers = units.select(*INTERVIEWER).distinct()
    for score_df in scores:
        interviewers = staging.join_large(interviewers, score_df, INTERVIEWER, "left")
    return interviewers.fillna(0)


def interviewer_scores(
    items: DataFrame, units: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the pattern scores, ``pca_score`` and ``responsible_score`` for each interviewer.

    ``responsible_score`` is the PCA score normalised to sum to 1 within each survey.
    If no score varies, all interviewers get the same value.
    """
    patterns = list(filter(settings.uses, PATTERNS))
    tasks = (
        partial(pattern_score, items, pattern, settings.min_items)
        for pattern in patterns
    )
    scores = [
        score_df.drop("n_counted")
        for score_df in staging.run_in_parallel(items.sparkSession, *tasks)
    ]
    interviewers, survey_keys = groups.checkpoint_and_size_groups(
        join_interviewer_scores(units, scores), SURVEY
    )

    input_columns = [
        f"s__{pattern}"
        for pattern in patterns
        if f"s__{pattern}" not in settings.excluded_scores
    ]
    with_totals = groups.with_aggregates(
        pca_scores(interviewers, input_columns, survey_keys),
        survey_keys,
        _sum=deterministic_sum(F.col("pca_score")),
        _count=F.count(F.lit(1)),
    )
    normalised_score = F.coalesce(
        safe_divide(F.col("pca_score"), F.col("_sum")), 1 / F.col("_count")
    )
    return with_totals.withColumn("responsible_score", normalised_score).drop(
        "_sum", "_count"
    )


def _flag_low_entropy(
    items: DataFrame, choices: Column, min_per_value: int, is_assessed: Column
) -> DataFrame:
    counts, question_keys = groups.checkpoint_and_size_groups(
        peers.choice_counts(items, choices, QUESTION, "responsible"), QUESTION
    )
    entropies = peers.choice_entropy(
        counts, question_keys, "responsible", min_per_value
    )
    entropy = F.when(is_assessed, F.col("entropy"))
    return with_quantiles(
        entropies, entropy, question_keys, peer_median=0.5
    ).withColumn("is_flagged", entropy < F.col("peer_median") * _LOW_ENTROPY_RATIO)
