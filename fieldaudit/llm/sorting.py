"""Running totals and as-of joins over range partitions, so a skewed key never has to fit in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldaudit.operators import ordered, staging


def with_running_total(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], amount: Column
) -> DataFrame:
    """Add a ``running`` column with the cumulative sum of ``amount`` per group, including the current row."""
    partitioned = ordered.slice_by_range(
        df, group_by, order_by, _num_range_partitions(df)
    )
    return ordered.with_running_total(
        partitioned, group_by, order_by, amount, "running", "_total"
    ).drop("_total")


def asof_join(probes: DataFrame, facts: DataFrame, same_time: bool) -> DataFrame:
    """Left-join each probe row to the ``fact`` with the same ``key`` and the latest earlier ``time``.

    If ``same_time`` is true, facts with an equal time also match. Ties on time go to the greatest fact.
    Both sides are range-partitioned together, and the last preceding fact is carried into each partition.
    """
    tiebreaker = F.when(F.col("fact").isNotNull(), 0).otherwise(1 if same_time else -1)
    combined = staging.union([probes, facts]).withColumn("_turn", tiebreaker)
    order_by = ["time", "_turn", "fact"]
    combined = ordered.slice_by_range(
        combined,
        ["key"],
        [*order_by, F.xxhash64(*probes.columns)],
        _num_range_partitions(combined),
    )

    fact_struct = F.when(F.col("fact").isNotNull(), F.struct("key", "time", "fact"))
    preceding_ranges = Window.orderBy(ordered.SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried_facts = (
        combined.groupBy(ordered.SLICE_COLUMN)
        .agg(F.max(fact_struct).alias("_last"))
        .select(
            ordered.SLICE_COLUMN,
            F.max("_last").over(preceding_ranges).alias("_inherited"),
        )
    )
    fill_window = (
        Window.partitionBy(ordered.SLICE_COLUMN, "key")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = combined.withColumn(
        "fact", F.last("fact", True).over(fill_window)
    ).where(F.col("_turn") != 0)
    fallback_fact = F.when(
        F.col("_inherited.key") == F.col("key"), F.col("_inherited.fact")
    )
    return staging.attach(forward_filled, carried_facts, [ordered.SLICE_COLUMN]).select(
        *probes.columns, F.coalesce("fact", fallback_fact).alias("fact")
    )


def _num_range_partitions(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2)
