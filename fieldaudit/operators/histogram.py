"""Exact per-group order statistics, computed from counts per distinct value.

Partial aggregation collapses a heavily skewed value into one row before the shuffle. Cumulative
counts come from :mod:`fieldaudit.operators.ordered`, so a group may also have more distinct values
than fit in one task, which Spark's built-in ``percentile`` doesn't support.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.operators import groups, ordered, staging

# Approximate quantiles have a relative rank error of at most 1 / _ACCURACY. The margin is five times that.
_ACCURACY = 1000
_MARGIN = 5 / _ACCURACY


@dataclass(frozen=True)
class Histogram:
    """A histogram with one bin per group and ``value``, holding the total ``weight`` of its rows."""

    bins: DataFrame
    by: Sequence[str]
    slices: int
    most_bins: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        value: str | Column,
        by: Sequence[str],
        **bin_aggregates: Column,
    ) -> Histogram:
        """Build a histogram of a column's non-null values in one pass.

        Keyword aggregates add columns to the bins, or override the default ``weight``.
        """
        value = F.col(value) if isinstance(value, str) else value
        aggregates = staging.alias_columns(
            **{"weight": F.count(F.lit(1)), **bin_aggregates}
        )
        counts = (
            df.where(value.isNotNull())
            .groupBy(*by, value.alias("value"))
            .agg(*aggregates)
        )
        # Sorted bins compress much better, both in storage and in later shuffles.
        bins, metrics = staging.checkpoint_with_metrics(
            counts.sortWithinPartitions(*by, "value")
        )
        num_slices = ordered.slices_needed(bins, by, metrics["rows"])
        return cls(
            bins,
            groups.SmallGroups(by) if num_slices == 1 else list(by),
            num_slices,
            metrics["rows"],
        )

    def with_bins(self, bins: DataFrame) -> Histogram:
        """Return a copy with the given bins, which must not increase any group's bin count."""
        return replace(self, bins=bins)

    def where(self, condition: Column) -> Histogram:
        """Filter the bins by a condition."""
        return self.with_bins(self.bins.where(condition))

    def gated(
        self, more_rows_than: Column | int, min_distinct: Column | int
    ) -> Histogram:
        """Keep only the groups with enough rows and distinct values to be assessed."""
        size_aggregates = {"_rows": F.sum("weight"), "_distinct": F.count("value")}
        bins = groups.with_aggregates(self.bins, self.by, **size_aggregates)
        is_eligible = (F.col("_rows") > more_rows_than) & (
            F.col("_distinct") >= min_distinct
        )
        return self.with_bins(bins.where(is_eligible).drop(*size_aggregates))

    def cumulative(self) -> DataFrame:
        """Return the bins with their cumulative weight (``at_most``) and the group's ``total``."""
        bins = ordered.slice_by_range(self.bins, self.by, ["value"], self.slices)
        return ordered.with_running_total(
            bins, self.by, ["value"], F.col("weight"), running="at_most", total="total"
        )

    def summary(self, **aggregates: Column) -> DataFrame:
        """Return one row per group with aggregates over :meth:`cumulative`, such as :func:`quantile`."""
        return (
            self.cumulative()
            .groupBy(*self.by)
            .agg(*staging.alias_columns(**aggregates))
        )


def order_statistic(rank: Column, value: str = "value") -> Column:
    """Return an aggregate expression for the value at a 0-based ascending rank within the group."""
    return F.min(F.when(F.col("at_most") > rank, F.col(value)))


def quantile(fraction: float) -> Column:
    """Return an aggregate expression for the linearly interpolated quantile, bit-identical to ``percentile``."""
    rank = (F.col("total") - 1) * fraction
    lower = order_statistic(F.floor(rank))
    upper = order_statistic(F.ceil(rank))
    interpolated = (
        F.max(F.ceil(rank) - rank) * lower + F.max(rank - F.floor(rank)) * upper
    )
    return F.when(lower == upper, lower).otherwise(interpolated)


def group_quantiles(
    df: DataFrame, value: str | Column, by: Sequence[str], **fractions: float
) -> DataFrame:
    """Return one row per group with the requested interpolated quantiles, e.g. ``median=0.5``."""
    if groups.are_small(by):
        return df.groupBy(*by).agg(
            *staging.alias_columns(**_percentiles(value, fractions))
        )
    return Histogram.of(df, value, by).summary(
        **{name: quantile(f) for name, f in fractions.items()}
    )


def selected_quantiles(
    df: DataFrame, value: str, by: Sequence[str], **fractions: float
) -> DataFrame:
    """Compute exact :func:`group_quantiles` for a few large, high-cardinality groups. Scans the input twice.

    Approximate quantiles give a narrow range around each target. Values outside are clamped to a range
    bound, which preserves the ranks inside it, so only the values inside are shuffled and sorted.
    """
    if groups.are_small(by):
        return group_quantiles(df, value, by, **fractions)
    cutoffs = [
        min(max(f + margin, 0.0), 1.0)
        for f in sorted(fractions.values())
        for margin in (-_MARGIN, _MARGIN)
    ]
    estimates = F.when(
        F.count(value) > _ACCURACY, F.percentile_approx(value, cutoffs, _ACCURACY)
    )
    with_bounds = staging.attach(df, df.groupBy(*by).agg(estimates.alias("_ends")), by)
    value_col, bounds = F.col(value), F.col("_ends")
    clamped_up = (
        F.when(value_col <= bounds[i + 1], F.greatest(value_col, bounds[i]))
        for i in range(0, len(cutoffs), 2)
    )
    clamped_down = F.when(
        value_col.isNotNull(), F.least(value_col, bounds[len(cutoffs) - 1])
    )
    return group_quantiles(
        with_bounds, F.coalesce(*clamped_up, clamped_down), by, **fractions
    )


def with_quantiles(
    df: DataFrame, value: str | Column, by: Sequence[str], **fractions: float
) -> DataFrame:
    """Add each group's :func:`group_quantiles` to its rows."""
    if groups.are_small(by):
        return groups.with_aggregates(df, by, **_percentiles(value, fractions))
    return staging.attach(df, group_quantiles(df, value, by, **fractions), by)


def _percentiles(
    value: str | Column, fractions: Mapping[str, float]
) -> dict[str, Column]:
    return {name: F.percentile(value, fraction) for name, fraction in fractions.items()}
