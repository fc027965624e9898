"""Convert outlier scores to flags, using a fixed contamination rate or a threshold derived from the scores."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.operators import groups, ordered, staging
from fieldaudit.operators.histogram import Histogram, order_statistic
from fieldaudit.operators.median_filter import max_running_median
from fieldaudit.settings import AUTO

# Relative tolerance for comparing scores that are ratios of long sums, which accumulate rounding error.
RATIO_TOLERANCE = 1e-9


def to_decimal_fraction(fraction: float) -> Column:
    """Convert a fraction to a decimal literal, so that products such as 0.9 times 10 are exact."""
    return F.lit(Decimal(str(fraction))).cast("decimal(13, 12)")


def contamination_threshold(fraction: Column, score: str = "value") -> Column:
    """Aggregate a histogram of scores to the score exceeded by at most ``fraction`` of the rows."""
    return order_statistic(F.floor((F.col("total") - 1) * (1 - fraction)), score)


def with_threshold(
    df: DataFrame,
    score: str,
    by: Sequence[str],
    fraction: Column,
    weight: str | None = None,
) -> DataFrame:
    """Add each group's :func:`contamination_threshold`. ``weight`` is an optional frequency weight column."""
    row_weight = F.when(F.col(score).isNotNull(), F.col(weight) if weight else 1)
    if not groups.are_small(by):
        histogram = Histogram.of(df, score, by, weight=F.sum(row_weight))
        return staging.attach(
            df, histogram.summary(threshold=contamination_threshold(fraction)), by
        )
    with_totals = ordered.with_running_total(
        df, by, [score], row_weight, running="at_most", total="total"
    )
    threshold = contamination_threshold(fraction, score)
    return groups.with_aggregates(with_totals, by, threshold=threshold).drop(
        "at_most", "total"
    )


def exceeds_threshold(
    score: Column, threshold: Column, tolerance: Column | float = 0.0
) -> Column:
    """Return whether a score exceeds the threshold by more than a relative tolerance; never null."""
    return F.coalesce(score - threshold > F.abs(threshold) * tolerance, F.lit(False))


def flag_scores(
    df: DataFrame,
    score: str,
    by: Sequence[str],
    contamination: float | str,
    order: Sequence[str] = (),
    tolerance: float = 0.0,
    weight: str | None = None,
) -> DataFrame:
    """Add each group's ``threshold`` and an ``is_outlier`` flag. Tied scores get the same flag.

    With a contamination of ``"auto"``, the threshold is the maximum running median of the scores
    sorted by ``order``. With a fixed contamination, ``weight`` is an optional frequency weight column.
    """
    if contamination == AUTO:
        df = staging.attach(df, max_running_median(df, score, by, order), by)
    else:
        df = with_threshold(df, score, by, to_decimal_fraction(contamination), weight)
    return df.withColumn(
        "is_outlier", exceeds_threshold(F.col(score), F.col("threshold"), tolerance)
    )
