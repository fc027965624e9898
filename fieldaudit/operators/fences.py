"""Threshold-based outlier detection: IQR fences, z-scores and orders of magnitude."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.functions.numbers import magnitude, shift_to_positive
from fieldaudit.operators import groups
from fieldaudit.operators.histogram import with_quantiles
from fieldaudit.operators.thresholds import to_decimal_fraction


def iqr_outliers(
    df: DataFrame, value: str, by: Sequence[str], reach: float = 1.5
) -> DataFrame:
    """Add ``lower_fence`` and ``upper_fence``, and flag values outside them as ``is_lower`` or ``is_upper``."""
    fences_df = _with_fences(
        df, F.col(value), by, reach, lower="lower_fence", upper="upper_fence"
    )
    return _flag_outliers(fences_df, value, "lower_fence", "upper_fence")


def two_pass_iqr_outliers(
    df: DataFrame, value: str, by: Sequence[str], reach: float = 1.5
) -> DataFrame:
    """Apply :func:`iqr_outliers`, then compute a ``second_lower_fence`` from the inliers.

    High outliers widen the first-pass fences and mask low outliers. ``is_two_pass_outlier`` flags
    values outside any of the three fences.
    """
    is_first_pass_outlier = F.col("is_lower") | F.col("is_upper")
    inlier = F.when(~is_first_pass_outlier, F.col(value))
    fences_df = _with_fences(
        iqr_outliers(df, value, by, reach),
        inlier,
        by,
        reach,
        lower="second_lower_fence",
    )
    is_second_pass_outlier = _null_to_false(F.col(value) < F.col("second_lower_fence"))
    return fences_df.withColumn(
        "is_two_pass_outlier", is_first_pass_outlier | is_second_pass_outlier
    )


def zscore_outliers(
    df: DataFrame, value: str, by: Sequence[str], deviations: float = 2.5
) -> DataFrame:
    """Add limits ``deviations`` sample standard deviations from the mean, plus ``is_lower`` and ``is_upper``."""
    statistics = {"_mean": F.avg(value), "_deviation": F.stddev_samp(value)}
    # Floating-point error can shift the mean of identical doubles, which would flag a constant group.
    mean = F.when(F.col("_deviation") == 0, F.col(value)).otherwise(F.col("_mean"))
    margin = F.col("_deviation") * deviations
    limits = {"lower_limit": mean - margin, "upper_limit": mean + margin}
    limits_df = (
        groups.with_aggregates(df, by, **statistics)
        .withColumns(limits)
        .drop(*statistics)
    )
    return _flag_outliers(limits_df, value, *limits)


def magnitude_outliers(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    max_distance: int = 3,
    rare_share: float = 0.02,
) -> DataFrame:
    """Flag values whose ``magnitude`` is rare or far from the group's ``usual_magnitude``.

    Adds those two columns, ``is_far``, ``is_rare`` and ``is_outlier``.
    """
    value_magnitude = F.col("magnitude")
    magnitude_count = F.col("_alike")
    magnitudes_df = groups.with_aggregates(
        df, by, _minimum=F.min(value), _rows=F.count(value)
    ).withColumn(
        "magnitude", magnitude(shift_to_positive(F.col(value), F.col("_minimum")))
    )
    counts_df = groups.with_aggregates(
        magnitudes_df,
        groups.extend_group_keys(by, "magnitude"),
        _alike=F.count(value_magnitude),
    )
    counts_df = groups.with_aggregates(
        counts_df, by, _mode=F.mode(value_magnitude, deterministic=True)
    )
    usual_magnitude = F.greatest("_mode", F.lit(1))
    is_far = F.abs(value_magnitude - usual_magnitude) > max_distance
    is_rare = F.when(
        value_magnitude.isNotNull(),
        magnitude_count <= F.col("_rows") * to_decimal_fraction(rare_share),
    )
    output_cols = {
        "usual_magnitude": usual_magnitude,
        "is_far": is_far,
        "is_rare": is_rare,
        "is_outlier": is_far | is_rare,
    }
    return counts_df.withColumns(output_cols).drop(
        "_minimum", "_rows", "_alike", "_mode"
    )


def cap_durations(
    df: DataFrame, duration: str, by: Sequence[str], reach: float = 1.5
) -> DataFrame:
    """Add ``capped_duration``, which caps outliers at the group's longest inlier duration.

    ``is_extreme`` flags durations of an unusually high order of magnitude. ``is_outlier`` flags those
    above the upper IQR fence of the non-extreme durations.
    """
    seconds = F.col(duration)
    duration_magnitude = magnitude(F.col(duration) + 1)
    flagged_df = with_quantiles(df, duration_magnitude, by, _usual=0.9).withColumn(
        "is_extreme", (duration_magnitude > 1) & (duration_magnitude > F.col("_usual"))
    )
    fences_df = _with_fences(
        flagged_df, F.when(~F.col("is_extreme"), seconds), by, reach, upper="_fence"
    )
    is_outlier = seconds > F.col("_fence")
    capped = F.when(is_outlier, F.col("_cap")).otherwise(seconds)
    return (
        groups.with_aggregates(fences_df, by, _cap=F.max(F.when(~is_outlier, seconds)))
        .withColumns({"is_outlier": is_outlier, "capped_duration": capped})
        .drop("_usual", "_fence", "_cap")
    )


def _with_fences(
    df: DataFrame,
    value: Column,
    by: Sequence[str],
    reach: float,
    lower: str = "_lower",
    upper: str = "_upper",
) -> DataFrame:
    """Add IQR fence columns named ``lower`` and ``upper``. A fence left with its default name is dropped."""
    q1, q3 = F.col("_first"), F.col("_third")
    margin = (q3 - q1) * reach
    return (
        with_quantiles(df, value, by, _first=0.25, _third=0.75)
        .withColumns({lower: q1 - margin, upper: q3 + margin})
        .drop("_first", "_third", "_lower", "_upper")
    )


def _flag_outliers(df: DataFrame, value: str, lower: str, upper: str) -> DataFrame:
    return df.withColumns(
        {
            "is_lower": _null_to_false(F.col(value) < F.col(lower)),
            "is_upper": _null_to_false(F.col(value) > F.col(upper)),
        }
    )


def _null_to_false(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))
