"""Score each interview by the fraction of its observations that a detector flags.

Eight features are checked in the same way, so they run as one dataflow with the feature as an extra
grouping column. Observations are counted by value, the detectors score the distinct values, and
each group's results are aggregated into one small *rule* that is joined back to the observations.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.keys import INTERVIEW, QUESTION
from fieldaudit.operators import (
    ecod,
    groups,
    inne,
    neighbours,
    ordered,
    staging,
    thresholds,
)
from fieldaudit.operators.histogram import Histogram
from fieldaudit.operators.median_filter import max_running_median_by_position
from fieldaudit.settings import AUTO, Settings

GROUP_KEYS = ["survey_name", "feature", "question"]
# Sort order within a group for automatic thresholding. Columns missing from a table are skipped.
ROW_ORDER = ["interview__id", "variable_name", "roster_level", "responsible"]


@dataclass(frozen=True)
class Check:
    """Outlier detection configuration for one feature.

    Attributes:
        feature: Feature name in the settings; the score column is ``s__<feature>``.
        source: Source table of the observations: ``items``, ``removals`` or ``units``.
        column: Column that holds the observed values.
        detector: ``ecod``, ``cof`` or ``inne``.
        per_question: Group by question instead of by survey, skipping questions with too few rows.
        min_distinct: Minimum number of distinct values for a group to be assessed.
        two_sided: Produce separate ``_lower`` and ``_upper`` scores.
        lists_outliers: The rule lists the flagged values instead of a normal range. Required when
            outliers can lie between normal values, and feasible because the domain is small.
        spares_common: Don't flag values that are more frequent than every normal value.
        assessed_only: Exclude observations in unassessed groups instead of counting them as normal.
        if_unobserved: Default score for an interview with no observations.
    """

    feature: str
    source: str
    column: str
    detector: str = "ecod"
    per_question: bool = True
    min_distinct: int = 3
    two_sided: bool = False
    lists_outliers: bool = False
    spares_common: bool = False
    assessed_only: bool = False
    if_unobserved: float | None = 0.0

    def flags(self) -> dict[str, Column]:
        """Return each score's flag expression for rows joined to their rule; null for excluded rows."""
        value = F.col(self.column)
        rule = F.col(f"{self.feature}_rule")
        is_lower = value < rule["lowest_normal"]
        is_upper = value > rule["highest_normal"]
        score_name = f"s__{self.feature}"
        if self.two_sided:
            flags = {f"{score_name}_lower": is_lower, f"{score_name}_upper": is_upper}
        elif self.lists_outliers:
            flags = {score_name: F.array_contains(rule["outliers"], value)}
        else:
            flags = {score_name: is_lower | is_upper}
        if self.assessed_only:
            return flags
        default_flag = F.when(value.isNotNull(), False)
        return {name: F.coalesce(flag, default_flag) for name, flag in flags.items()}


CHECKS = (
    Check("answer_changed", "items", "answer_changed", min_distinct=1),
    Check("answer_duration", "items", "answer_duration", two_sided=True),
    Check(
        "answer_hour_set",
        "items",
        "answer_hour",
        per_question=False,
        min_distinct=1,
        lists_outliers=True,
        spares_common=True,
        if_unobserved=None,
    ),
    Check("answer_removed", "removals", "answer_removed", min_distinct=1),
    Check(
        "answer_selected",
        "items",
        "answer_selected",
        two_sided=True,
        assessed_only=True,
    ),
    Check(
        "first_decimal", "items", "first_decimal", detector="cof", lists_outliers=True
    ),
    Check(
        "sequence_jump", "items", "sequence_jump", detector="inne", lists_outliers=True
    ),
    Check(
        "total_elapse",
        "units",
        "elapse_step",
        per_question=False,
        min_distinct=1,
        two_sided=True,
    ),
)


class CheckRun:
    """Runs the checks enabled in the settings on tables keyed by ``Check.source``."""

    def __init__(self, sources: Mapping[str, DataFrame], settings: Settings) -> None:
        self.settings = settings
        self.checks = [check for check in CHECKS if settings.uses(check.feature)]
        self._sources = [
            (sources[name], [check for check in self.checks if check.source == name])
            for name in sorted({check.source for check in self.checks})
        ]
        self._observations = staging.union(
            _extract_observations(*source) for source in self._sources
        )

    def verdicts(self) -> DataFrame:
        """Return each assessed group's distinct values with ``weight``, ``score`` and ``is_outlier``."""
        histogram = Histogram.of(self._observations, "value", GROUP_KEYS).gated(
            more_rows_than=self._each(
                lambda c: self.settings.min_items if c.per_question else 0
            ),
            min_distinct=self._each(lambda c: c.min_distinct),
        )

        def run_detector(detector: str) -> DataFrame:
            checks = [check for check in self.checks if check.detector == detector]
            bins = histogram.where(self._any(lambda c: c in checks))
            tolerance = thresholds.RATIO_TOLERANCE if detector == "cof" else 0.0
            is_outlier = thresholds.exceeds_threshold(
                F.col("score"), F.col("threshold"), tolerance
            )
            with_thresholds = self._with_thresholds(
                self._score(bins, detector), histogram.by, checks
            )
            return with_thresholds.withColumn("is_outlier", is_outlier)

        tasks = (
            partial(run_detector, detector)
            for detector in sorted({c.detector for c in self.checks})
        )
        return staging.union(
            staging.run_in_parallel(histogram.bins.sparkSession, *tasks)
        )

    def flags(self, keep_columns: Sequence[str]) -> DataFrame:
        """Return ``keep_columns`` of each source row, one flag column per score and ``<feature>_assessed``."""
        rules = staging.prepare_lookup(self._rules())
        return staging.union(
            _add_check_flags(df, checks, rules, keep_columns)
            for df, checks in self._sources
        )

    def add_scores(self, units: DataFrame, **counts: Column) -> DataFrame:
        """Join interview scores to the units, plus any extra ``counts`` aggregated over :meth:`flags`."""
        defaults = {
            score: check.if_unobserved
            for check in self.checks
            for score in check.flags()
        }
        flag_rates = {score: F.expr(f"avg(int({score}))") for score in defaults}
        interview_scores = (
            self.flags(INTERVIEW)
            .groupBy(*INTERVIEW)
            .agg(*staging.alias_columns(**counts, **flag_rates))
        )
        filled_columns = {
            name: F.coalesce(name, F.lit(value))
            for name, value in (defaults | dict.fromkeys(counts, 0)).items()
        }
        return staging.join_large(
            units, interview_scores, INTERVIEW, "left"
        ).withColumns(filled_columns)

    def _score(self, histogram: Histogram, detector: str) -> DataFrame:
        if detector == "inne":
            return inne.isolation_scores(histogram, self.settings.seed)
        if detector == "cof":
            return neighbours.connectivity_scores(histogram)
        return ecod.tail_scores(histogram)

    def _with_thresholds(
        self, scored: DataFrame, group_keys: Sequence[str], checks: Sequence[Check]
    ) -> DataFrame:
        contamination = {
            check.feature: self.settings.contamination_of(check.feature)
            for check in checks
        }
        auto_features = [
            feature for feature, level in contamination.items() if level == AUTO
        ]
        fixed_levels = {
            f: thresholds.to_decimal_fraction(level)
            for f, level in contamination.items()
            if level != AUTO
        }
        is_automatic = F.col("feature").isin(auto_features)
        if auto_features or not groups.are_small(group_keys):
            scored = staging.stage_table(scored, "scored")
        results = []
        if fixed_levels:
            fixed_rows = scored.where(~is_automatic)
            results.append(
                thresholds.with_threshold(
                    fixed_rows,
                    "score",
                    group_keys,
                    _case_by_feature(fixed_levels),
                    "weight",
                )
            )
        if auto_features:
            auto_thresholds = max_running_median_by_position(
                self._scored_rows(scored, auto_features), "score", GROUP_KEYS
            )
            results.append(
                staging.attach(scored.where(is_automatic), auto_thresholds, GROUP_KEYS)
            )
        return staging.union(results)

    def _scored_rows(self, scored: DataFrame, features: Sequence[str]) -> DataFrame:
        """Return the observations of ``features`` with their ``score`` and position in the row order.

        Scores are joined separately per feature, so only high-cardinality features need a shuffle join.
        """

        def join_scores(df: DataFrame, check: Check) -> DataFrame:
            scores = scored.where(F.col("feature") == check.feature).select(
                "value", *GROUP_KEYS, "score"
            )
            observations = _extract_observations(df, [check], ordered.POSITION_COLUMN)
            return observations.join(
                staging.hint_by_size(scores, scores.count()), ["value", *GROUP_KEYS]
            )

        tasks = []
        for df, checks in self._sources:
            if checks := [check for check in checks if check.feature in features]:
                value_columns = [check.column for check in checks]
                sort_columns = [name for name in ROW_ORDER if name in df.columns]
                keep_columns = [
                    name for name in QUESTION if name in df.columns
                ] + value_columns
                indexed = ordered.with_position(
                    df.dropna("all", subset=value_columns), sort_columns, keep_columns
                )
                tasks += [partial(join_scores, indexed, check) for check in checks]
        return staging.union(staging.run_in_parallel(scored.sparkSession, *tasks))

    def _rules(self) -> DataFrame:
        """Build each ``<feature>_rule`` per survey and question: the normal range and any listed outliers."""
        value = F.col("value")
        is_normal = ~F.col("is_outlier")
        # More frequent values rank higher; ties go to the lower value.
        rank_key = F.when(
            self._any(lambda c: c.lists_outliers),
            F.struct("weight", (-value).alias("lowness"), "value"),
        )
        exempt_frequent = self._any(lambda c: c.spares_common)
        max_normal_rank = F.col("_commonest")
        filtered_outliers = F.filter(
            "outliers", lambda outlier: ~exempt_frequent | (outlier < max_normal_rank)
        )
        rule = F.struct(
            "lowest_normal",
            "highest_normal",
            filtered_outliers["value"].alias("outliers"),
        )
        pivot_exprs = (
            F.expr(
                f"first(rule) FILTER (WHERE feature = '{check.feature}') AS {check.feature}_rule"
            )
            for check in self.checks
        )
        return (
            self.verdicts()
            .groupBy(*GROUP_KEYS)
            .agg(
                F.min(F.when(is_normal, value)).alias("lowest_normal"),
                F.max(F.when(is_normal, value)).alias("highest_normal"),
                F.max(F.when(is_normal, rank_key)).alias("_commonest"),
                F.collect_list(F.when(~is_normal, rank_key)).alias("outliers"),
            )
            .withColumn("rule", rule)
            .groupBy("survey_name", "question")
            .agg(*pivot_exprs)
        )

    def _any(self, predicate: Callable[[Check], bool]) -> Column:
        """Return whether the row belongs to a check that satisfies ``predicate``."""
        return F.col("feature").isin(
            [check.feature for check in self.checks if predicate(check)]
        )

    def _each(self, get_setting: Callable[[Check], Any]) -> Column:
        """Return a column with the result of ``get_setting`` for the row's check."""
        return _case_by_feature(
            {check.feature: F.lit(get_setting(check)) for check in self.checks}
        )


def _case_by_feature(values: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("feature") == name, value) for name, value in values.items())
    )


def _add_check_flags(
    df: DataFrame,
    checks: Sequence[Check],
    rules: DataFrame,
    keep_columns: Sequence[str],
) -> DataFrame:
    """Join the rules to ``df`` and return ``keep_columns`` with each check's flags."""
    for per_question in sorted({check.per_question for check in checks}):
        rule_columns = [
            f"{check.feature}_rule"
            for check in checks
            if check.per_question == per_question
        ]
        df = df.withColumn(
            "question", F.col("variable_name") if per_question else F.lit("")
        )
        df = df.join(
            rules.select("survey_name", "question", *rule_columns),
            ["survey_name", "question"],
            "left",
        )
    flag_columns = {}
    for check in checks:
        is_assessed = F.expr(
            f"{check.column} IS NOT NULL AND {check.feature}_rule IS NOT NULL"
        )
        flag_columns |= {**check.flags(), f"{check.feature}_assessed": is_assessed}
    return df.select(*keep_columns, *staging.alias_columns(**flag_columns))


def _extract_observations(
    df: DataFrame, checks: Sequence[Check], *keep_columns: str
) -> DataFrame:
    """Unpivot ``df`` to one row per input row and check, dropping null values."""
    stack_args = ", ".join(
        f"'{check.feature}', {'variable_name' if check.per_question else repr('')}, double({check.column})"
        for check in checks
    )
    stack_expr = f"stack({len(checks)}, {stack_args}) AS (feature, question, value)"
    return df.selectExpr("survey_name", *keep_columns, stack_expr).dropna(
        subset="value"
    )
