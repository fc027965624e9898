"""Binary classification metrics that measure how well a score separates positive from negative rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldaudit.operators import ordered
from fieldaudit.operators.histogram import Histogram


def area_under_curve(
    df: DataFrame, score: str, label: str, by: Sequence[str]
) -> DataFrame:
    """Return each group's ROC ``auc``, with the row count and mean score of both classes.

    The AUC is the fraction of positive-negative pairs in which the positive row scores higher, with
    ties counting as half. It is computed from cumulative counts, without materialising the pairs.
    """
    histogram = Histogram.of(
        df, score, by, weight=F.count_if(~F.col(label)), hits=F.count_if(label)
    )
    positives = F.col("hits")
    negatives = F.col("weight")
    value = F.col("value")
    u_statistic = F.sum(positives * (F.col("at_most") - negatives / 2))
    return histogram.summary(
        n_true=F.sum(positives),
        n_false=F.sum(negatives),
        mean_true=F.try_divide(F.sum(positives * value), F.sum(positives)),
        mean_false=F.try_divide(F.sum(negatives * value), F.sum(negatives)),
        auc=F.try_divide(
            u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
        ),
    )


def lift_curve(
    df: DataFrame, order: ordered.SortOrder, label: str, by: Sequence[str]
) -> DataFrame:
    """Return cumulative positives, precision, lift and recall for each group and ``top_percent`` from 1 to 100."""
    ranked = ordered.with_rank(df, by, order, "_rank", "_size")
    # Bucket rows by the first percentage that selects them, which leaves at most 100 rows per group.
    buckets = ranked.groupBy(
        *by, F.expr("(_rank - 1) * 100 div _size + 1").alias("_from")
    ).agg(F.max("_rank").alias("n_selected"), F.count_if(label).alias("_hits"))
    group_window = Window.partitionBy(*by)
    cumulative_window = group_window.orderBy("_from")
    curve = buckets.withColumns(
        {
            "_to": F.lead("_from", 1, 101).over(cumulative_window) - 1,
            "n_true": F.sum("_hits").over(cumulative_window),
            "_all_hits": F.sum("_hits").over(group_window),
            "_size": F.max("n_selected").over(group_window),
        }
    )
    precision = F.col("n_true") / F.col("n_selected")
    prevalence = F.col("_all_hits") / F.col("_size")
    return curve.select(
        *by,
        F.explode(F.sequence("_from", "_to").cast("array<int>")).alias("top_percent"),
        "n_selected",
        prevalence.alias("prevalence"),
        "n_true",
        precision.alias("true_share"),
        F.try_divide(precision, prevalence).alias("lift"),
        F.try_divide("n_true", "_all_hits").alias("recall"),
    )
