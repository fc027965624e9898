"""Add group-level aggregates to rows, choosing the strategy by group size.

The default aggregates first and joins the result back, which is safe at any size but costs a Spark job
per step. Groups known to be small use a window function instead, so consecutive steps share one
shuffle. Callers mark groups as small by passing ``by`` as :class:`SmallGroups`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldaudit.operators import staging


class SmallGroups(tuple):
    """Grouping columns for which a row count has confirmed that every group fits in one task."""


def are_small(by: Sequence[str]) -> bool:
    """Return whether the groups are known to be small."""
    return isinstance(by, SmallGroups)


def extend_group_keys(by: Sequence[str], *columns: str) -> Sequence[str]:
    """Append columns to the grouping keys, preserving the :class:`SmallGroups` marker."""
    return SmallGroups((*by, *columns)) if are_small(by) else [*by, *columns]


def checkpoint_and_size_groups(
    df: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, Sequence[str]]:
    """Checkpoint a DataFrame, and return ``by`` as :class:`SmallGroups` if the whole DataFrame is small."""
    df, metrics = staging.checkpoint_with_metrics(df)
    is_small = metrics["rows"] <= staging.get_limit(df, staging.SMALL_TABLE_ROWS)
    return df, SmallGroups(by) if is_small else list(by)


def with_aggregates(
    df: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Each expression must be a single aggregate function call."""
    if are_small(by) or not aggregates:
        window = Window.partitionBy(*by)
        return df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
    return staging.attach(
        df, df.groupBy(*by).agg(*staging.alias_columns(**aggregates)), by
    )


def with_group_size(df: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    """Add the number of rows in each row's group."""
    return with_aggregates(df, by, **{name: F.count(F.lit(1))})
