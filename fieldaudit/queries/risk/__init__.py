"""Queries for each unit's combined risk and its component scores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fieldaudit.jobs.refreshing import refresh_scores
from fieldaudit.keys import SURVEY
from fieldaudit.operators import groups
from fieldaudit.plans.risk import Scores, isolation_risk, get_score_columns, unit_scores
from fieldaudit.queries import inputs
from fieldaudit.queries.events import CONSENT
from fieldaudit.queries.inputs import UNIT_KEYS, resolve_output_folder
from fieldaudit.settings import Settings
from fieldaudit.sources.store import Store
from fieldaudit.sources.tables import RawTables

_RISK_COLUMNS = ["responsible_score", "isolation_score"]


def unit_isolation_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each unit's risk from its interview-level scores, without interviewer weighting."""
    fieldwork = inputs.fieldwork(spark, folder)
    risk = isolation_risk(
        *groups.checkpoint_and_size_groups(unit_scores(fieldwork), SURVEY),
        fieldwork.settings,
        keep_scores=False
    )
    return risk.select(*UNIT_KEYS, "isolation_score", "isolation_risk")


def risk_score_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    first_run: datetime = datetime(2024, 4, 1),
) -> DataFrame:
    """Write the score table to ``output`` as of ``first_run``, refresh it with all data, and return it."""
    store = Store(spark, resolve_output_folder(spark, output, "scores"))
    refresh_scores(RawTables(spark, folder, as_of=first_run), store)
    return refresh_scores(RawTables(spark, folder), store)
