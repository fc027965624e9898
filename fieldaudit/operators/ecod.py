"""Univariate outlier detection by empirical tail probability (ECOD; Li et al., TKDE 2022)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.operators import groups, staging
from fieldaudit.operators.histogram import Histogram
from fieldaudit.operators.thresholds import (
    contamination_threshold,
    to_decimal_fraction,
    with_threshold,
)


def tail_scores(histogram: Histogram) -> DataFrame:
    """Return the bins with a ``score``: the negative log of the value's smaller tail probability."""
    at_least = F.col("total") - F.col("at_most") + F.col("weight")
    score = F.log(F.col("total") / F.least(F.col("at_most"), at_least))
    return histogram.cumulative().select(
        *histogram.by, "value", "weight", score.alias("score")
    )


def normal_ranges(
    histogram: Histogram, scored_bins: DataFrame, contamination_levels: Sequence[float]
) -> DataFrame:
    """Return the score ``threshold`` and the inlier value range per group and ``contamination`` level.

    The score increases monotonically towards each tail, so the outliers are the values outside that range.
    """
    thresholds = F.array(
        *(
            F.struct(
                F.lit(level).alias("contamination"),
                contamination_threshold(to_decimal_fraction(level)).alias("threshold"),
            )
            for level in contamination_levels
        )
    )
    score_histogram = histogram.with_bins(
        scored_bins.withColumn("value", F.col("score"))
    )
    level_thresholds = score_histogram.summary(_levels=thresholds).select(
        *histogram.by, F.inline("_levels")
    )
    return (
        staging.attach(scored_bins, level_thresholds, histogram.by)
        .where(F.col("score") <= F.col("threshold"))
        .groupBy(*histogram.by, "contamination", "threshold")
        .agg(
            F.min("value").alias("lowest_normal"),
            F.max("value").alias("highest_normal"),
        )
    )


def tail_flags(value: Column) -> dict[str, Column]:
    """Build non-null ``is_lower`` and ``is_upper`` flags for rows that include their group's inlier range."""
    return {
        "is_lower": F.coalesce(value < F.col("lowest_normal"), F.lit(False)),
        "is_upper": F.coalesce(value > F.col("highest_normal"), F.lit(False)),
    }


def ecod_scores(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Add each row's ``ecod_score`` within its group."""
    return _join_bins_to_rows(df, value, by, tail_scores(Histogram.of(df, value, by)))


def ecod_outliers(
    df: DataFrame, value: str, by: Sequence[str], contamination: float = 0.1
) -> DataFrame:
    """Add ``ecod_score``, ``is_outlier`` and the tail flags ``is_lower`` and ``is_upper``."""
    histogram = Histogram.of(df, value, by)
    bins = with_threshold(
        tail_scores(histogram),
        "score",
        histogram.by,
        to_decimal_fraction(contamination),
        "weight",
    )
    is_outlier = F.col("score") > F.col("threshold")
    inlier = F.when(~is_outlier, F.col("value"))
    bins = groups.with_aggregates(
        bins, histogram.by, lowest_normal=F.min(inlier), highest_normal=F.max(inlier)
    )
    return _join_bins_to_rows(
        df, value, by, bins, is_outlier=is_outlier, **tail_flags(F.col("value"))
    )


def _join_bins_to_rows(
    df: DataFrame, value: str, by: Sequence[str], bins: DataFrame, **flags: Column
) -> DataFrame:
    columns = staging.alias_columns(
        **{value: F.col("value")}, ecod_score=F.col("score"), **flags
    )
    return staging.attach(df, bins.select(*by, *columns), [value, *by])
