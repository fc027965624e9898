"""Compute each unit's scores and combine them into a single risk score from 0 to 100.

Every column named ``s__*`` is included, so custom scores can be joined to :class:`Scores`
before computing risk. Risk scores are relative and only comparable within one survey and run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.functions.numbers import deterministic_sum
from fieldaudit.keys import INTERVIEWER, ITEM, SURVEY, UNIT
from fieldaudit.operators import groups, scaling, sieves, staging
from fieldaudit.operators.forest import isolation_forest
from fieldaudit.plans import locations
from fieldaudit.plans.checks import CHECKS, CheckRun
from fieldaudit.plans.fieldwork import Fieldwork
from fieldaudit.plans.interviewers import interviewer_scores
from fieldaudit.settings import Settings, validate_names

# Time features are bucketed so that the isolation forest ignores small differences.
DURATION_BUCKET_SECONDS = 300
CLOCK_CHANGE_BUCKET_SECONDS = 600


class Scores(NamedTuple):
    """Unit-level and interviewer-level scores."""

    units: DataFrame
    interviewers: DataFrame

    @classmethod
    def of(cls, fieldwork: Fieldwork) -> Scores:
        """Compute all scores enabled in the settings."""
        items, units = fieldwork.items, fieldwork.units
        return cls(
            *staging.run_in_parallel(
                items.sparkSession,
                lambda: staging.checkpoint(unit_scores(fieldwork)),
                lambda: staging.prepare_lookup(
                    interviewer_scores(items, units, fieldwork.settings)
                ),
            )
        )

    def risk(self, settings: Settings, keep_scores: bool = True) -> DataFrame:
        """Compute ``unit_risk_score`` from :func:`isolation_risk`, optionally weighted by interviewer score."""
        score_columns = get_score_columns(self.units) + get_score_columns(
            self.interviewers
        )
        validate_names(settings.excluded_scores, score_columns, "score of this run")
        units, surveys = groups.checkpoint_and_size_groups(self.units, SURVEY)
        weights = self.interviewers.select(*INTERVIEWER, "responsible_score")
        units = isolation_risk(units, surveys, settings, keep_scores).join(
            weights, INTERVIEWER, "left"
        )
        weight = F.col("responsible_score") if settings.weigh_by_interviewer else 1
        weighted = units.withColumn("_weighted", F.col("isolation_risk") * weight)
        return scaling.rescale(weighted, "_weighted", surveys, "unit_risk_score").drop(
            "_weighted"
        )

    def report(self) -> DataFrame:
        """Return each unit's scores and its interviewer's scores as doubles.

        A unit score that is constant within a survey is uninformative, so it is set to null for that survey.
        """
        varying_scores = _nullify_constant_scores(
            *groups.checkpoint_and_size_groups(self.units, SURVEY),
            get_score_columns(self.units),
        )
        interviewer_lookup = self.interviewers.select(
            *INTERVIEWER, *get_score_columns(self.interviewers)
        )
        return varying_scores.selectExpr(
            *UNIT,
            "survey_version",
            *(f"_{name} AS {name}" for name in get_score_columns(self.units)),
        ).join(interviewer_lookup, INTERVIEWER, "left")


def get_score_columns(df: DataFrame) -> list[str]:
    """Return the sorted names of the ``s__*`` score columns."""
    return sorted(name for name in df.columns if name.startswith("s__"))


def unit_scores(fieldwork: Fieldwork) -> DataFrame:
    """Return each unit with all enabled scores for its interview."""
    settings = fieldwork.settings
    items = fieldwork.items
    units = fieldwork.units
    if not settings.uses("gps"):
        return behaviour_scores(fieldwork)
    scored_units, gps_scores = staging.run_in_parallel(
        units.sparkSession,
        lambda: behaviour_scores(fieldwork),
        lambda: locations.location_scores(items, settings),
    )
    return locations.add_location_scores(scored_units, gps_scores)


def behaviour_scores(fieldwork: Fieldwork) -> DataFrame:
    """Return each unit with scores derived from its interview features and item checks."""
    settings = fieldwork.settings
    score_exprs = {
        "time_changed": _bucketize_seconds(
            F.abs("time_changed"), CLOCK_CHANGE_BUCKET_SECONDS
        ),
        "total_duration": _bucketize_seconds(
            F.col("total_duration"), DURATION_BUCKET_SECONDS
        ),
        "days_from_start": F.floor(F.col("days_from_start") / 7).cast("int"),
        "pause_duration": F.try_divide("pause_duration", "total_elapse"),
        "pause_count": F.try_divide("pause_count", "number_answered"),
        "number_answered": F.col("number_answered"),
        "number_unanswered": F.col("number_unanswered"),
    }
    units = fieldwork.units.select(
        *UNIT,
        "survey_version",
        *(
            score.alias(f"s__{name}")
            for name, score in score_exprs.items()
            if settings.uses(name)
        ),
    )
    if not settings.uses(*(check.feature for check in CHECKS)):
        return units
    bucketed_units = fieldwork.units.withColumn(
        "elapse_step",
        _bucketize_seconds(F.col("total_elapse"), DURATION_BUCKET_SECONDS),
    )
    sources = {
        "items": fieldwork.items,
        "removals": fieldwork.removals,
        "units": bucketed_units,
    }
    return CheckRun(sources, settings).add_scores(units)


def item_scores(items: DataFrame, settings: Settings) -> DataFrame:
    """Return each item's contribution to its interview's scores: 1 if flagged, 0 if not, null if not applicable."""
    item_keys = items.select(*ITEM, "responsible")
    enabled_features = [
        check.feature
        for check in CHECKS
        if check.source == "items" and settings.uses(check.feature)
    ]

    def compute_flags() -> DataFrame:
        flagged = CheckRun(
            {"items": items}, replace(settings, features=enabled_features)
        ).flags(item_keys.columns)
        return flagged.select(
            *item_keys.columns,
            *(F.col(name).cast("int") for name in get_score_columns(flagged)),
        )

    def compute_gps_scores() -> DataFrame:
        return staging.join_large(
            *locations.location_checks(items, settings), ITEM
        ).selectExpr(
            *ITEM,
            "proximity_count AS s__gps_proximity_counts",
            "int(is_outlier) AS s__gps_outlier",
            "int(is_extreme) AS s__gps_extreme_outlier",
        )

    tasks = [
        compute_flags if enabled_features else lambda: item_keys,
        *([compute_gps_scores] if settings.uses("gps") else []),
    ]
    flagged, *gps_scores = staging.run_in_parallel(items.sparkSession, *tasks)
    return sieves.attach_sparse(flagged, *gps_scores, ITEM) if gps_scores else flagged


def isolation_risk(
    scores: DataFrame,
    surveys: Sequence[str],
    settings: Settings,
    keep_scores: bool = True,
) -> DataFrame:
    """Add each unit's ``isolation_score`` and ``isolation_risk``, the same score capped and rescaled to 0-100.

    Capping at the 95th percentile prevents a few extreme units from compressing all other scores towards 0.
    If ``keep_scores`` is false, the ``s__*`` columns are dropped early to avoid storing and shuffling them.
    """
    names = [
        name
        for name in get_score_columns(scores)
        if name not in settings.excluded_scores
    ]
    aggs = {
        f"_sum_{name}": deterministic_sum(F.col(name), decimals=12) for name in names
    }
    aggs |= {f"_count_{name}": F.count(name) for name in names}
    # Missing scores are imputed with the mean, and constant scores become 0. The forest draws splits
    # uniformly within each score's range, so scaling to unit variance would have no effect.
    features = {
        f"_{n}": F.expr(f"coalesce(_{n} - try_divide(double(_sum_{n}), _count_{n}), 0)")
        for n in names
    }
    centred = (
        _nullify_constant_scores(scores, surveys, names, **aggs)
        .withColumns(features)
        .drop(*aggs)
    )
    if not keep_scores:
        centred = centred.drop(*get_score_columns(scores))
    key_columns = ["interview__id", "responsible"]
    scored = isolation_forest(
        centred, list(features), surveys, key_columns, settings.seed
    ).drop(*features)
    if not groups.are_small(surveys):
        scored = staging.checkpoint(scored)
    capped = scaling.cap_at_quantile(scored, "isolation_score", surveys, "_capped")
    return scaling.rescale(capped, "_capped", surveys, "isolation_risk").drop("_capped")


def _nullify_constant_scores(
    scores: DataFrame,
    surveys: Sequence[str],
    names: Sequence[str],
    **extra_aggs: Column,
) -> DataFrame:
    """Add ``extra_aggs`` and a ``_<score>`` copy of each score, set to null in surveys where it is constant."""
    range_aggs = {
        f"_{agg}_{name}": F.expr(f"{agg}({name})")
        for name in names
        for agg in ("min", "max")
    }
    score_exprs = {
        f"_{name}": F.expr(f"if(_min_{name} < _max_{name}, double({name}), NULL)")
        for name in names
    }
    return (
        groups.with_aggregates(scores, surveys, **range_aggs, **extra_aggs)
        .withColumns(score_exprs)
        .drop(*range_aggs)
    )


def _bucketize_seconds(seconds: Column, bucket_size: int) -> Column:
    return F.rint(seconds / bucket_size).cast("bigint")
