"""Queries on the GPS locations recorded by interviewers."""

from pyspark.sql import DataFrame, SparkSession

from fieldaudit.functions.answers import GPS
from fieldaudit.plans import locations
from fieldaudit.queries import inputs
from fieldaudit.queries.inputs import ITEM_KEYS, UNIT_KEYS
from fieldaudit.settings import DEFAULT_CONTAMINATION, Settings


def gps_proximity(spark: SparkSession, folder: str) -> DataFrame:
    """Count each location's neighbours within 10 metres plus the accuracy radii of both points."""
    points_with_counts = locations.with_proximity(_load_points(spark, folder))
    return points_with_counts.select(
        *ITEM_KEYS, "latitude", "longitude", "proximity_count"
    )


def gps_too_close(spark: SparkSession, folder: str) -> DataFrame:
    """Flag locations within 20 metres of another location."""
    return locations.with_too_close(_load_points(spark, folder)).select(
        *ITEM_KEYS, "is_too_close"
    )


def gps_extreme_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag locations at (0, 0) or far outside the survey area."""
    flagged = locations.with_extreme_flags(_load_points(spark, folder))
    return flagged.select(
        *ITEM_KEYS, "is_zero", "distance_km", "threshold_km", "is_extreme"
    )


def gps_lof(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the local outlier factor (LOF) of each location in the survey area."""
    scored = locations.outlier_factors(_load_points(spark, folder), "lof")
    return scored.selectExpr(
        *ITEM_KEYS, "k_distance AS k_distance_km", "score AS lof_score"
    )


def gps_cof(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the connectivity-based outlier factor (COF) of each location in the survey area."""
    scored = locations.outlier_factors(_load_points(spark, folder), "cof")
    return scored.selectExpr(
        *ITEM_KEYS, "chain_distance AS chain_distance_km", "score AS cof_score"
    )


def gps_local_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Flag locations that are local outliers relative to the clusters of interviews."""
    flagged = locations.with_local_outliers(
        _load_points(spark, folder), DEFAULT_CONTAMINATION["gps"]
    )
    return flagged.select(*ITEM_KEYS, "detector", "local_score", "is_outlier")


def score_gps(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the location check results into per-unit scores."""
    items, units = inputs.items_and_units(spark, folder, "gps")
    return locations.add_location_scores(
        units, locations.location_scores(items, Settings())
    ).select(
        *UNIT_KEYS,
        "s__gps_proximity_counts",
        "s__gps_outlier",
        "s__gps_extreme_outlier",
        "s__gps"
    )


def _load_points(spark: SparkSession, folder: str) -> locations.GpsPoints:
    return locations.GpsPoints.of(inputs.items(spark, folder, GPS))
