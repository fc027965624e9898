"""Queries for monitoring risk, selecting units for review and analysing review outcomes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fieldaudit.jobs.backlog import Backlog
from fieldaudit.keys import INTERVIEWER
from fieldaudit.operators import staging
from fieldaudit.plans import monitoring, outcome_model, reviews
from fieldaudit.plans.risk import Scores
from fieldaudit.queries import inputs
from fieldaudit.queries.inputs import UNIT_KEYS, resolve_output_folder
from fieldaudit.settings import Settings
from fieldaudit.sources.tables import RawTables


def risk_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly and monthly mean risk for each interviewer and team."""
    return monitoring.risk_over_time(
        _compute_risk_with_start(spark, folder),
        RawTables(spark, folder).read("field_staff"),
    )


def warning_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each warned interviewer's mean risk before and after the warning."""
    staff = RawTables(spark, folder).read("field_staff")
    return monitoring.warning_effect(
        _compute_risk_with_start(spark, folder), staff
    ).select(
        *INTERVIEWER,
        "warned_at",
        "n_before",
        "n_after",
        "mean_risk_before",
        "mean_risk_after",
        "has_improved",
    )


def review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Select each week's units for review: the top 10% by risk and a 5% sample of the rest."""
    queue = reviews.build_review_queue(
        _compute_risk(spark, folder), RawTables(spark, folder).paradata
    )
    return queue.select(
        *UNIT_KEYS,
        "batch_week",
        "batch_size",
        "unit_risk_score",
        "risk_rank",
        "selection",
    )


def review_backlog_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the queue, then the recorded reviews, into the backlog at ``output`` and return its entries."""
    backlog = Backlog(spark, resolve_output_folder(spark, output, "backlog"))
    backlog.merge_queue(review_queue(spark, folder))
    backlog.merge_reviews(_load_reviews(spark, folder))
    return backlog.entries()


def lift_at_top(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lift in confirmed fakes among the highest-risk units relative to random selection."""
    return reviews.lift_at_top(
        _compute_risk(spark, folder), _load_reviews(spark, folder)
    )


def score_review_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well each deterministic score separates fake from genuine interviews."""
    fieldwork = inputs.fieldwork(spark, folder, Settings().switch(sequence_jump=False))
    return reviews.score_agreement(
        Scores.of(fieldwork).report(), _load_reviews(spark, folder)
    )


def review_outcome_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    train_before: datetime = datetime(2024, 4, 15),
) -> DataFrame:
    """Predict each unit's probability of being fake from earlier reviews. Write model metrics to ``output``."""
    scores = Scores.of(inputs.fieldwork(spark, folder)).report()
    predictions = staging.checkpoint(
        outcome_model.predict_fake_probabilities(
            scores, _load_reviews(spark, folder), train_before
        )
    )
    outcome_model.write_model_metrics(
        predictions, resolve_output_folder(spark, output, "model-quality")
    )
    return predictions.select(*UNIT_KEYS, "data_split", "is_fake", "fake_probability")


def _compute_risk(spark: SparkSession, folder: str) -> DataFrame:
    fieldwork = inputs.fieldwork(spark, folder)
    return Scores.of(fieldwork).risk(fieldwork.settings, keep_scores=False)


def _compute_risk_with_start(spark: SparkSession, folder: str) -> DataFrame:
    fieldwork = inputs.fieldwork(spark, folder)
    return monitoring.with_interview_start(
        Scores.of(fieldwork).risk(fieldwork.settings), fieldwork.units
    )


def _load_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return RawTables(spark, folder).read("review_outcomes")
