"""Select interviews for review and evaluate the scores against review outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.functions.clock import period_start
from fieldaudit.functions.numbers import ceil_percent_of
from fieldaudit.keys import INTERVIEW, SURVEY, UNIT
from fieldaudit.operators import ordered, separation, staging
from fieldaudit.plans.risk import get_score_columns

_TIE_BREAK_COLUMNS = ["interview__id", "responsible"]


def build_review_queue(
    risk: DataFrame,
    paradata: DataFrame,
    top_percent: int = 10,
    random_percent: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Assign each unit a ``risk_rank`` and ``selection`` within its survey and the week it was first received.

    In addition to the highest-risk units, a random sample of the rest is selected. This reveals
    what the score misses and ensures that any interviewer may be reviewed.
    """
    batch_keys = [*SURVEY, "batch_week"]
    batch_weeks = paradata.groupBy(*INTERVIEW).agg(
        period_start(F.min("received_at"), "week").alias("batch_week")
    )
    units = staging.join_large(
        risk.select(*UNIT, "unit_risk_score"), batch_weeks, INTERVIEW
    )
    ranked = ordered.with_rank(
        units, batch_keys, _risk_sort_order(), "risk_rank", "batch_size"
    ).withColumns(
        {
            "_is_top": F.col("risk_rank")
            <= ceil_percent_of(F.col("batch_size"), top_percent),
            "_lot": F.xxhash64(F.lit("review"), F.lit(seed), *_TIE_BREAK_COLUMNS),
        }
    )
    randomly_ranked = ordered.with_rank(
        ranked,
        [*batch_keys, "_is_top"],
        ["_lot", *_TIE_BREAK_COLUMNS],
        "_turn",
        "_pool",
    )
    selection = (
        F.when(F.col("_is_top"), "top_risk")
        .when(
            F.col("_turn") <= ceil_percent_of(F.col("_pool"), random_percent), "random"
        )
        .otherwise("none")
    )
    return randomly_ranked.withColumn("selection", selection).drop(
        "_is_top", "_lot", "_turn", "_pool"
    )


def verdicts(reviews: DataFrame) -> DataFrame:
    """Aggregate reviews per interview, taking ``is_fake`` from the latest conclusive review."""
    conclusive_review = F.when(
        F.col("is_fake").isNotNull(), F.struct("reviewed_at", "review_id", "is_fake")
    )
    latest_conclusive = F.max(conclusive_review)
    return (
        reviews.dropna(subset="interview__id")
        .groupBy("interview__id")
        .agg(
            F.count_distinct("review_id").alias("n_reviews"),
            F.max("reviewed_at").alias("last_reviewed_at"),
            latest_conclusive["is_fake"].alias("is_fake"),
            latest_conclusive["reviewed_at"].alias("decided_at"),
        )
    )


def with_review_outcomes(units: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the interview's ``is_fake`` and ``decided_at``; both are null without a verdict."""
    outcomes = verdicts(reviews).select("interview__id", "is_fake", "decided_at")
    return staging.join_large(units, outcomes, ["interview__id"], "left")


def lift_at_top(risk: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each survey's lift curve: confirmed fakes in the top 1 to 100 percent of labelled units by risk."""
    labelled = with_review_outcomes(risk, reviews).dropna(subset="is_fake")
    curve = separation.lift_curve(labelled, _risk_sort_order(), "is_fake", SURVEY)
    return curve.withColumnsRenamed({"n_true": "n_fake", "true_share": "fake_share"})


def score_agreement(scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute ROC AUC per survey and ``s__*`` column for confirmed fake versus genuine interviews."""
    labelled = with_review_outcomes(scores, reviews).dropna(subset="is_fake")
    long_scores = labelled.unpivot(
        [*SURVEY, "is_fake"], get_score_columns(scores), "score_name", "score"
    )
    return separation.area_under_curve(
        long_scores, "score", "is_fake", [*SURVEY, "score_name"]
    ).withColumnsRenamed(
        {
            "n_true": "n_fake",
            "n_false": "n_genuine",
            "mean_true": "mean_fake",
            "mean_false": "mean_genuine",
        }
    )


def _risk_sort_order() -> ordered.SortOrder:
    return [F.desc("unit_risk_score"), *_TIE_BREAK_COLUMNS]
