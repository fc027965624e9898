"""Monitor fieldwork over time: interviewer and team risk, and event arrivals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.functions.clock import period_start, span
from fieldaudit.functions.numbers import safe_divide, deterministic_sum
from fieldaudit.keys import INTERVIEWER, SURVEY, UNIT, VERSION
from fieldaudit.operators import staging
from fieldaudit.plans import events as ev

# An event is late if it reaches the server more than this many seconds after its event time.
LATE_ARRIVAL_SECONDS = 24 * 3600


def with_interview_start(risk: DataFrame, units: DataFrame) -> DataFrame:
    """Add the local and UTC interview start times to each unit's risk."""
    return staging.join_large(
        risk, units.select(*UNIT, "started_local", "started_utc"), UNIT
    )


def risk_over_time(risk_with_start: DataFrame, staff: DataFrame) -> DataFrame:
    """Compute weekly and monthly ``n_units`` and ``mean_risk`` by interviewer and by team."""
    daily_totals = risk_with_start.groupBy(
        *INTERVIEWER, F.col("started_local").cast("date").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("n_units"),
        deterministic_sum(F.col("unit_risk_score")).alias("risk"),
    )
    breakdowns = (
        staging.attach(
            daily_totals, staff.select("responsible", "team"), ["responsible"]
        )
        .withColumns(
            {period: period_start(F.col("day"), period) for period in ("week", "month")}
        )
        .selectExpr(
            "*",
            "stack(2, 'interviewer', responsible, 'team', coalesce(team, '')) AS (group_kind, group_name)",
        )
        .selectExpr(
            "*", "stack(2, 'week', week, 'month', month) AS (period_kind, period_start)"
        )
    )
    return breakdowns.groupBy(
        *SURVEY, "group_kind", "group_name", "period_kind", "period_start"
    ).agg(
        F.sum("n_units").alias("n_units"),
        safe_divide(F.sum("risk"), F.sum("n_units")).alias("mean_risk"),
    )


def warning_effect(risk_with_start: DataFrame, staff: DataFrame) -> DataFrame:
    """Compare each warned interviewer's unit count and mean risk before and after the warning."""
    warnings = staff.select("responsible", "warned_at").dropna(subset="warned_at")
    is_before = F.col("started_utc") < F.col("warned_at")
    aggs = {}
    for period, is_in_period in {"before": is_before, "after": ~is_before}.items():
        total_risk = deterministic_sum(F.when(is_in_period, F.col("unit_risk_score")))
        aggs[f"n_{period}"] = F.count_if(is_in_period)
        aggs[f"mean_risk_{period}"] = safe_divide(total_risk, F.count_if(is_in_period))
    return (
        risk_with_start.join(staging.prepare_lookup(warnings), "responsible")
        .groupBy(*INTERVIEWER, "warned_at")
        .agg(*staging.alias_columns(**aggs))
        .withColumn(
            "has_improved", F.col("mean_risk_after") < F.col("mean_risk_before")
        )
    )


def daily_arrival_counts(events: DataFrame) -> DataFrame:
    """Count prepared events, interviews, unknown answers and late arrivals per version and received date."""
    is_unknown = ev.is_event_type(ev.ANSWER_SET) & F.col("variable_name").isNull()
    is_late = F.col("received_at") - F.col("timestamp_utc") > span(LATE_ARRIVAL_SECONDS)
    return events.groupBy(
        *VERSION, F.col("received_at").cast("date").alias("received_date")
    ).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("interview__id").alias("n_interviews"),
        F.count_if(is_unknown).alias("n_unknown_answers"),
        F.count_if(is_late).alias("n_late"),
    )
