"""Profile each group's values, exactly or with sketches, and pivot features into matrices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldaudit.functions.numbers import magnitude
from fieldaudit.operators import staging

# At this accuracy, a quantile's rank error is at most 0.1 percent of the rows.
_SKETCH_ACCURACY = 1000
# HyperLogLog distinct counts use 2 ** 14 registers, for a standard error of 0.8 percent.
_REGISTER_BITS = 14
# Tail shares are estimated from 2 ** 9 - 1 quantiles, which adds at most 0.1 percent error.
_GRID_BITS = 9


def check_group_eligibility(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    more_rows_than: int = 100,
    min_distinct: int = 3,
    min_magnitudes: int = 3,
) -> DataFrame:
    """Check whether each group has enough rows and distinct values, and spans enough orders of magnitude."""
    counts = df.dropna(subset=value).groupBy(*by, value).count()
    profile = counts.groupBy(*by).agg(
        F.sum("count").alias("n_items"),
        F.count(value).alias("n_distinct"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    passes_frequency = (F.col("n_items") > more_rows_than) & (
        F.col("n_distinct") >= min_distinct
    )
    span = magnitude(F.col("max_value")) - magnitude(F.col("min_value"))
    return profile.withColumns(
        {
            "passes_frequency": passes_frequency,
            "magnitude_span": span,
            "passes_magnitude": span >= min_magnitudes,
        }
    )


def pivot_feature(
    df: DataFrame,
    feature: str,
    by: Sequence[str],
    pivot_col: str,
    pivot_values: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Return the feature's mean per group, with one column for each of the ``pivot_values`` in ``pivot_col``."""
    filtered = df.where(
        F.col(feature).isNotNull() & F.col(pivot_col).isin(*pivot_values)
    )
    if condition is not None:
        filtered = filtered.where(condition)
    means = {
        name: F.avg(F.when(F.col(pivot_col) == name, F.col(feature)))
        for name in pivot_values
    }
    return filtered.groupBy(*by).agg(*staging.alias_columns(**means))


def column_usability(
    matrix: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    min_non_null: int = 100,
    min_distinct: int = 3,
) -> DataFrame:
    """Per group, flag columns with enough non-null and distinct values for a detector, and constant columns."""
    cells = matrix.unpivot(list(by), list(columns), "column_name", "cell")
    return cell_usability(cells, [*by, "column_name"], min_non_null, min_distinct)


def cell_usability(
    cells: DataFrame, by: Sequence[str], min_non_null: int, min_distinct: int = 3
) -> DataFrame:
    """Compute :func:`column_usability` for a long-format matrix with one row per ``cell``."""
    counts = cells.groupBy(*by).agg(
        F.count("cell").alias("n_filled"), F.count_distinct("cell").alias("n_distinct")
    )
    return counts.withColumns(
        {
            "is_kept": (F.col("n_filled") >= min_non_null)
            & (F.col("n_distinct") >= min_distinct),
            "is_constant": F.col("n_distinct") <= 1,
        }
    )


def sketch_profile(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    percentiles: Sequence[int] = (25, 50, 75, 95),
) -> DataFrame:
    """Compute each group's count, range, and approximate cardinality and percentiles in one fixed-memory pass."""
    fractions = [percentile / 100 for percentile in percentiles]
    hll_sketch = F.hll_sketch_agg(F.xxhash64(value), _REGISTER_BITS)
    profile = (
        df.dropna(subset=value)
        .groupBy(*by)
        .agg(
            F.count(value).alias("n_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.hll_sketch_estimate(hll_sketch).alias("approx_distinct"),
            F.percentile_approx(value, fractions, _SKETCH_ACCURACY).alias("_quantiles"),
        )
    )
    quantiles = {
        f"p{percentile}": F.col("_quantiles")[i]
        for i, percentile in enumerate(percentiles)
    }
    return profile.withColumns(quantiles).drop("_quantiles")


def sketch_tail_shares(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Add ``share_at_most`` and ``share_at_least``, accurate to within 0.005, without sorting any group."""
    grid_size = 2**_GRID_BITS - 1
    fractions = F.expr(
        f"array({', '.join(f'{(i + 0.5) / grid_size}D' for i in range(grid_size))})"
    )
    grids = df.groupBy(*by).agg(
        F.percentile_approx(value, fractions, _SKETCH_ACCURACY).alias("_grid")
    )
    with_grid = staging.attach(df, grids, by)
    # Two unrolled binary searches count the quantiles at or below the value, and strictly below it.
    value_col = F.col(value)
    at_most = F.col("_at_most")
    below = F.col("_below")
    start = F.when(value_col.isNotNull(), 0)
    searched = with_grid.withColumns({"_at_most": start, "_below": start})
    for step in (2**bit for bit in reversed(range(_GRID_BITS))):
        searched = searched.withColumns(
            {
                "_at_most": at_most
                + (F.get("_grid", at_most + (step - 1)) <= value_col).cast("int")
                * step,
                "_below": below
                + (F.get("_grid", below + (step - 1)) < value_col).cast("int") * step,
            }
        )
    shares = {
        "share_at_most": at_most / grid_size,
        "share_at_least": (grid_size - below) / grid_size,
    }
    return searched.withColumns(shares).drop("_grid", "_at_most", "_below")
