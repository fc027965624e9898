"""Checks for exploring numeric answers and tuning detectors. They don't feed the risk score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.functions import numbers
from fieldaudit.keys import INTERVIEW, ITEM, QUESTION
from fieldaudit.operators import ecod, fences, peers, staging, thresholds
from fieldaudit.operators.forest import isolation_forest
from fieldaudit.operators.histogram import Histogram

SWEEP_PERCENTS = (1, 2, 5, 10, 11, 12, 15, 20)

_VALUE_COLUMN = "numeric_response"


def digit_distribution(numeric_items: DataFrame) -> DataFrame:
    """Compute the distribution of first and last digits (1 to 9) per interviewer and question."""
    digits = numeric_items.where(F.col(_VALUE_COLUMN) != 0).withColumns(
        {
            "first": F.col("first_digit"),
            "last": numbers.units_digit(F.col("value_text")),
        }
    )
    group_keys = [*QUESTION, "responsible"]
    unpivoted = digits.unpivot(group_keys, ["first", "last"], "digit_kind", "digit")
    return peers.digit_shares(unpivoted, "digit", [*group_keys, "digit_kind"])


def interviewer_outliers(numeric_items: DataFrame, consensus: float = 0.3) -> DataFrame:
    """Flag IQR outliers per question and interviewer, then apply the consensus rule.

    ``was_flagged`` holds the flag before the consensus rule and ``is_flagged`` the flag after it.
    """
    items = staging.checkpoint(
        numeric_items.select(*ITEM, "responsible", _VALUE_COLUMN)
    )
    iqr_flags = fences.iqr_outliers(items, _VALUE_COLUMN, [*QUESTION, "responsible"])
    flagged = iqr_flags.withColumn("was_flagged", F.col("is_lower") | F.col("is_upper"))
    return peers.unflag_by_consensus(
        flagged, _VALUE_COLUMN, "was_flagged", QUESTION, "responsible", consensus
    )


def isolation_forest_anomalies(
    numeric_items: DataFrame,
    contamination: float = 0.1,
    consensus: float = 0.6,
    seed: int = 42,
) -> DataFrame:
    """Count anomalies per interview and question, using an isolation forest on value and interviewer."""
    items = staging.checkpoint(
        numeric_items.select(*ITEM, "responsible", _VALUE_COLUMN)
    )
    row_key = ["interview__id", "roster_level"]
    scored = isolation_forest(
        items, [_VALUE_COLUMN], QUESTION, row_key, seed, category="responsible"
    )
    flagged = thresholds.flag_scores(
        staging.checkpoint(scored), "isolation_score", QUESTION, contamination
    )
    return (
        peers.unflag_by_consensus(
            flagged, _VALUE_COLUMN, "is_outlier", QUESTION, "responsible", consensus
        )
        .groupBy(*INTERVIEW, "variable_name")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.count_if("is_flagged").alias("n_anomalies"),
        )
    )


def contamination_sweep(
    items: DataFrame,
    feature: str,
    percents: Sequence[int] = SWEEP_PERCENTS,
    min_items: int = 100,
) -> DataFrame:
    """Count an item feature's outliers per assessed question at each contamination level."""
    items = staging.checkpoint(items.select(*QUESTION, "interview__id", feature))
    histogram = Histogram.of(items, feature, QUESTION).gated(min_items, min_distinct=3)
    scored = staging.checkpoint(ecod.tail_scores(histogram))
    ranges = staging.prepare_lookup(
        ecod.normal_ranges(histogram, scored, [p / 100 for p in percents])
    )
    group_keys = [*QUESTION, "contamination"]
    outlier_counts = (
        items.join(ranges, QUESTION)
        .withColumns(ecod.tail_flags(F.col(feature)))
        .where(F.col("is_lower") | F.col("is_upper"))
        .groupBy(*group_keys)
        .agg(
            F.count_if("is_lower").alias("n_lower"),
            F.count_if("is_upper").alias("n_upper"),
            F.count_distinct("interview__id").alias("n_interviews"),
        )
    )
    item_counts = scored.groupBy(*QUESTION).agg(F.sum("weight").alias("n_items"))
    return (
        staging.join_large(
            item_counts.join(ranges, QUESTION), outlier_counts, group_keys, "left"
        )
        .fillna(0, ["n_lower", "n_upper", "n_interviews"])
        .withColumn(
            "contamination_percent", F.rint(F.col("contamination") * 100).cast("int")
        )
    )
