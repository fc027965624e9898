"""Window functions over groups of any size.

A standard window sorts each group in a single task, so these operators use one for groups known to
be small. Larger groups are range-partitioned by a ``_slice`` column: the window is evaluated within
each slice, and one summary row per slice propagates state between slices. Groups with a null
``_slice`` are not split and incur no overhead.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fieldaudit.operators import groups, staging

SLICE_COLUMN = "_slice"
POSITION_COLUMN = "_position"
# Slices are hash-partitioned across tasks, so each core needs several to balance the load.
_SLICES_PER_CORE = 4

SortOrder = Sequence[str | Column]


def slices_needed(df: DataFrame, by: Sequence[str], num_rows: int) -> int:
    """Return the number of range slices needed for ``num_rows`` rows, or 1 if all groups are small."""
    if (
        num_rows <= staging.get_limit(df, staging.ROWS_PER_TASK)
        or _find_large_groups(df, by).isEmpty()
    ):
        return 1
    return _slice_count_for_rows(df, num_rows)


def slice_by_range(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, num_slices: int
) -> DataFrame:
    """Range-partition the DataFrame into roughly equal slices. Rows with equal sort keys stay together."""
    if num_slices == 1:
        return df
    return staging.checkpoint(_assign_range_slices(df, by, order_by, num_slices))


def slice_large_groups(
    df: DataFrame,
    by: Sequence[str],
    order_by: SortOrder,
    source: DataFrame | None = None,
) -> DataFrame:
    """Split only the large groups into slices. Duplicate rows must be safe to drop.

    Large groups are deduplicated first, before any shuffle, which often makes them small. If ``df`` is
    expensive to compute, pass an upstream ``source`` with at least as many rows to measure group sizes.
    """
    large_groups = _find_large_groups(df if source is None else source, by)
    large_groups, metrics = staging.checkpoint_with_metrics(
        large_groups, total=F.sum("count")
    )
    if not metrics["rows"]:
        return df
    large_groups = staging.hint_by_size(large_groups, metrics["rows"])
    deduplicated = df.join(large_groups, list(by), "left_semi").distinct()
    sliced = staging.stage_table(
        _assign_range_slices(
            deduplicated, by, order_by, _slice_count_for_rows(df, metrics["total"])
        ),
        "large",
    )
    if _find_large_groups(sliced, by).isEmpty():
        sliced = sliced.drop(SLICE_COLUMN)
    return staging.union([df.join(large_groups, list(by), "left_anti"), sliced])


def slice_columns(df: DataFrame) -> list[str]:
    """Return the columns a projection must retain for downstream windows to run per slice."""
    return [SLICE_COLUMN] if SLICE_COLUMN in df.columns else []


def with_aggregates(
    df: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row."""
    if SLICE_COLUMN not in df.columns or not aggregates:
        return groups.with_aggregates(df, groups.SmallGroups(by), **aggregates)
    per_group = (
        _filter_sliced_rows(df)
        .groupBy(*by)
        .agg(F.struct(*staging.alias_columns(**aggregates)).alias("_across"))
    )
    windowed = groups.with_aggregates(
        df, groups.SmallGroups([*by, SLICE_COLUMN]), **aggregates
    )
    merged_cols = {name: F.coalesce(f"_across.{name}", name) for name in aggregates}
    return (
        staging.attach(windowed, per_group, by).withColumns(merged_cols).drop("_across")
    )


def with_running_total(
    df: DataFrame,
    by: Sequence[str],
    order_by: SortOrder,
    amount: Column,
    running: str,
    total: str,
) -> DataFrame:
    """Add the running total of ``amount``, including the current row, and its group total."""

    def build_sums(
        column: Column, partition_cols: Sequence[str], sort_cols: SortOrder
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        frame_ends = {running: Window.currentRow, total: Window.unboundedFollowing}
        return {
            name: F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, end))
            for name, end in frame_ends.items()
        }

    if SLICE_COLUMN not in df.columns:
        return df.withColumns(build_sums(amount, by, order_by))

    slice_keys = [*by, SLICE_COLUMN]
    subtotals = (
        _filter_sliced_rows(df).groupBy(*slice_keys).agg(F.sum(amount).alias("_own"))
    )
    cross_slice_sums = build_sums(F.col("_own"), by, [SLICE_COLUMN])
    offsets = subtotals.select(
        *slice_keys,
        (cross_slice_sums[running] - F.col("_own")).alias("_before"),
        cross_slice_sums[total].alias("_all"),
    )
    merged_cols = {
        running: F.coalesce("_before", F.lit(0)) + F.col(running),
        total: F.coalesce("_all", total),
    }
    windowed = df.withColumns(build_sums(amount, slice_keys, order_by))
    return (
        staging.attach(windowed, offsets, slice_keys)
        .withColumns(merged_cols)
        .drop("_before", "_all", SLICE_COLUMN)
    )


def with_rank(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, rank: str, size: str
) -> DataFrame:
    """Add a 1-based row number within each group and the group size. The sort order must have no ties."""
    if not groups.are_small(by):
        df, metrics = staging.checkpoint_with_metrics(df)
        df = slice_by_range(df, by, order_by, slices_needed(df, by, metrics["rows"]))
    return with_running_total(df, by, order_by, F.lit(1), rank, size)


def with_position(
    df: DataFrame, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Materialise ``columns`` with an increasing, non-consecutive ``_position`` that encodes the sort order.

    Nulls sort last. The input is scanned three times, so it should already be materialised.
    """
    sort_keys = [F.asc_nulls_last(name) for name in order_by]
    sorted_df = staging.into_ranges(df, sort_keys).sortWithinPartitions(*sort_keys)
    return staging.stage_table(
        sorted_df.select(
            *columns, F.monotonically_increasing_id().alias(POSITION_COLUMN)
        ),
        "positions",
    )


def with_previous(
    df: DataFrame,
    by: Sequence[str],
    order_by: str,
    values: Mapping[str, Column],
    backwards: bool = False,
) -> DataFrame:
    """Add each expression's previous non-null value within the group (the next one if ``backwards``)."""
    direction, last_by = (F.desc, F.min_by) if backwards else (F.asc, F.max_by)

    def preceding_window(partition_cols: Sequence[str], sort_col: str) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(direction(sort_col))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    slice_keys = [*by, SLICE_COLUMN] if SLICE_COLUMN in df.columns else by
    row_window = preceding_window(slice_keys, order_by)
    windowed = df.withColumns(
        {name: F.last(v, True).over(row_window) for name, v in values.items()}
    )
    if SLICE_COLUMN not in df.columns:
        return windowed

    last_values = {
        name: last_by(v, F.when(v.isNotNull(), F.col(order_by)))
        for name, v in values.items()
    }
    fill_values = F.struct(
        *(
            F.last(name, True).over(preceding_window(by, SLICE_COLUMN)).alias(name)
            for name in values
        )
    )
    fill_lookup = (
        _filter_sliced_rows(df)
        .groupBy(*slice_keys)
        .agg(*staging.alias_columns(**last_values))
        .select(*slice_keys, fill_values.alias("_carried"))
    )
    merged_cols = {name: F.coalesce(name, f"_carried.{name}") for name in values}
    return (
        staging.attach(windowed, fill_lookup, slice_keys)
        .withColumns(merged_cols)
        .drop("_carried")
    )


def _slice_count_for_rows(df: DataFrame, num_rows: int) -> int:
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(num_rows / staging.get_limit(df, staging.ROWS_PER_TASK)),
        cores * _SLICES_PER_CORE,
    )


def _assign_range_slices(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, num_slices: int
) -> DataFrame:
    """Assign slice IDs by range partitioning. Boundaries are sampled, so materialise the result before reuse."""
    return df.repartitionByRange(num_slices, *by, *order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def _find_large_groups(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(*by)
        .count()
        .where(F.col("count") > staging.get_limit(df, staging.ROWS_PER_TASK))
    )


def _filter_sliced_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col(SLICE_COLUMN).isNotNull())
