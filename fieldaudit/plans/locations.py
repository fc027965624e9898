"""GPS checks for co-located interviews, points outside the survey area and local outliers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldaudit.functions import answers, geo
from fieldaudit.keys import INTERVIEW, ITEM, SURVEY
from fieldaudit.operators import groups, proximity, sieves, staging, thresholds
from fieldaudit.operators.histogram import selected_quantiles, with_quantiles
from fieldaudit.operators.neighbours import Neighbourhoods
from fieldaudit.settings import AUTO, BY_SIZE, Settings

# Two points are co-located if they are within this distance plus the sum of their GPS accuracies.
SAME_LOCATION_METRES = 10
TOO_CLOSE_METRES = 20
# A point is outside the survey area if its distance from the centre exceeds Q3 + factor * (Q3 - median).
EXTREME_DISTANCE_FACTOR = 3.5
# Unless a detector is set, surveys with at least this many points are scored by LOF, smaller ones by COF.
LOF_MIN_POINTS = 10_000

_AXES = ["x", "y", "z"]
_LOCATION_KEYS = ["x", "y", *SURVEY, "detector"]
_LOF_MIN_POINTS_BY_DETECTOR = {BY_SIZE: LOF_MIN_POINTS, "cof": math.inf, "lof": 0}
_OUTLIER_FACTOR_METHODS = {
    "cof": Neighbourhoods.connectivity_factor,
    "lof": Neighbourhoods.local_outlier_factor,
}


class GpsPoints(NamedTuple):
    """Geolocated items with Cartesian ``x``, ``y`` and ``z`` columns, and their survey grouping keys."""

    rows: DataFrame
    surveys: Sequence[str]

    @classmethod
    def of(cls, items: DataFrame) -> GpsPoints:
        """Extract GPS points from the items that have both a latitude and a longitude."""
        gps_items = items.select(*ITEM, "latitude", "longitude", "accuracy").where(
            F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        )
        cartesian_columns = geo.to_cartesian(F.col("latitude"), F.col("longitude"))
        return cls(
            *groups.checkpoint_and_size_groups(
                gps_items.withColumns(cartesian_columns), SURVEY
            )
        )


def with_proximity(points: GpsPoints) -> DataFrame:
    """Add ``proximity_count``, the number of other points in the survey that may be co-located."""
    radius_km = (SAME_LOCATION_METRES / 2 + F.greatest("accuracy", F.lit(0.0))) / 1000
    points_with_radius = points.rows.withColumn("reach", radius_km)
    return proximity.count_within_reach(
        points_with_radius,
        SURVEY,
        "proximity_count",
        staging.known_row_count(points.rows),
    )


def with_too_close(points: GpsPoints, metres: float = TOO_CLOSE_METRES) -> DataFrame:
    """Add ``is_too_close``: whether another point in the survey is closer than ``metres`` (great-circle distance)."""
    return proximity.has_neighbour_within(
        points.rows, SURVEY, geo.arc_to_chord_km(metres / 1000), "is_too_close"
    )


def with_extreme_flags(points: GpsPoints) -> DataFrame:
    """Add ``is_extreme`` for points at (0, 0) (``is_zero``) or far from the survey's centre.

    The centre is the median of each axis's distinct values, so frequently repeated locations don't bias it.
    """
    flagged = points.rows.withColumn(
        "is_zero", (F.col("latitude") == 0) & (F.col("longitude") == 0)
    )
    has_gps_fix = ~F.col("is_zero")
    coordinates = (
        flagged.where(has_gps_fix)
        .unpivot(SURVEY, _AXES, "axis", "coordinate")
        .distinct()
    )
    if not groups.are_small(points.surveys):
        coordinates = staging.checkpoint(
            coordinates.sortWithinPartitions(*coordinates.columns)
        )
    medians = selected_quantiles(
        coordinates,
        "coordinate",
        groups.extend_group_keys(points.surveys, "axis"),
        median=0.5,
    )
    centre_aggs = {
        f"_centre_{axis}": F.max(F.when(F.col("axis") == axis, F.col("median")))
        for axis in _AXES
    }
    distance = geo.euclidean_norm(
        *(F.col(axis) - F.col(f"_centre_{axis}") for axis in _AXES)
    )
    point_distances = (
        staging.attach(
            flagged,
            medians.groupBy(*SURVEY).agg(*staging.alias_columns(**centre_aggs)),
            SURVEY,
            points.rows,
        )
        .withColumn("distance_km", F.when(has_gps_fix, distance))
        .drop(*centre_aggs)
    )
    quantiles = {"_median": 0.5, "_third": 0.75}
    if groups.are_small(points.surveys):
        point_distances = with_quantiles(
            point_distances, "distance_km", points.surveys, **quantiles
        )
    else:
        point_distances = staging.attach(
            point_distances,
            selected_quantiles(point_distances, "distance_km", SURVEY, **quantiles),
            SURVEY,
        )
    threshold = F.when(
        has_gps_fix,
        F.col("_third")
        + (F.col("_third") - F.col("_median")) * EXTREME_DISTANCE_FACTOR,
    )
    is_extreme = ~has_gps_fix | (F.col("distance_km") > threshold)
    return point_distances.withColumns(
        {"threshold_km": threshold, "is_extreme": is_extreme}
    ).drop(*quantiles)


def outlier_factors(points: GpsPoints, detector: str) -> DataFrame:
    """Score the non-extreme points with ``cof`` or ``lof``, using only ``x`` and ``y``."""
    in_area_points = staging.checkpoint(
        with_extreme_flags(points).where(~F.col("is_extreme"))
    )
    scores = _OUTLIER_FACTOR_METHODS[detector](
        _build_neighbourhoods(in_area_points, SURVEY, points)
    )
    return staging.attach(in_area_points, scores, ["x", "y", *SURVEY])


def with_local_outliers(
    points: GpsPoints, contamination: float | str, lof_from: float = LOF_MIN_POINTS
) -> DataFrame:
    """Extend :func:`with_extreme_flags` with ``detector``, ``local_score`` and ``is_outlier`` for non-extreme points."""
    rows, scores = _score_points(points, lof_from)
    if scores is None:
        return rows.withColumns(
            {"local_score": F.lit(None).cast("double"), "is_outlier": F.lit(False)}
        )

    is_used_once = groups.are_small(points.surveys) and contamination != AUTO
    scores = scores.select(*_LOCATION_KEYS, F.col("score").alias("local_score"))
    scored = staging.attach(
        rows, scores, _LOCATION_KEYS, rows if is_used_once else None
    )
    sort_columns = ["interview__id", "variable_name", "roster_level"]
    return thresholds.flag_scores(
        scored,
        "local_score",
        points.surveys,
        contamination,
        sort_columns,
        thresholds.RATIO_TOLERANCE,
    )


def with_outlier_flags(
    points: GpsPoints, contamination: float | str, lof_from: float = LOF_MIN_POINTS
) -> DataFrame:
    """Flag outliers like :func:`with_local_outliers`, but omit the scores.

    For large inputs with a fixed contamination, flag the distinct locations and join back only the few outliers.
    """
    if groups.are_small(points.surveys) or contamination == AUTO:
        return with_local_outliers(points, contamination, lof_from).drop(
            "local_score", "threshold"
        )
    rows, scores = _score_points(points, lof_from)
    if scores is None:
        return rows.withColumn("is_outlier", F.lit(False))

    scores = staging.checkpoint(scores.select(*_LOCATION_KEYS, "weight", "score"))
    flagged = thresholds.flag_scores(
        scores,
        "score",
        SURVEY,
        contamination,
        tolerance=thresholds.RATIO_TOLERANCE,
        weight="weight",
    )
    outliers = flagged.where("is_outlier").select(*_LOCATION_KEYS, "is_outlier")
    return sieves.attach_sparse(rows, outliers, _LOCATION_KEYS).fillna(
        False, "is_outlier"
    )


def location_checks(items: DataFrame, settings: Settings) -> list[DataFrame]:
    """Return two DataFrames of points: one with ``proximity_count``, one with ``is_outlier`` and ``is_extreme``."""
    points = GpsPoints.of(items)
    proximity_counts, outlier_flags = staging.run_in_parallel(
        items.sparkSession,
        partial(with_proximity, points),
        partial(
            with_outlier_flags,
            points,
            settings.contamination_of("gps"),
            _LOF_MIN_POINTS_BY_DETECTOR[settings.gps_detector],
        ),
    )
    return [
        proximity_counts.select(*ITEM, "proximity_count"),
        outlier_flags.select(*ITEM, "is_outlier", "is_extreme"),
    ]


def location_scores(items: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate the four GPS scores for each interview that has items."""
    proximity_counts, outlier_flags = location_checks(items, settings)
    # The items already cover every interview, so drop points that add nothing to a total before the shuffle.
    contributing_points = [
        proximity_counts.where("proximity_count != 0"),
        outlier_flags.where("is_outlier OR is_extreme"),
    ]
    combined = staging.union(
        [*contributing_points, items.select(*INTERVIEW, "node_type")]
    )
    return combined.groupBy(*INTERVIEW).agg(
        F.coalesce(F.sum("proximity_count"), F.lit(0)).alias("s__gps_proximity_counts"),
        F.count_if("is_outlier").alias("s__gps_outlier"),
        F.count_if("is_extreme").alias("s__gps_extreme_outlier"),
        F.count_if(F.col("node_type") == answers.GPS).alias("s__gps"),
    )


def add_location_scores(units: DataFrame, scores: DataFrame) -> DataFrame:
    """Left-join :func:`location_scores` to units. Units without items get a null ``s__gps`` and 0 for the rest."""
    count_columns = [
        "s__gps_proximity_counts",
        "s__gps_outlier",
        "s__gps_extreme_outlier",
    ]
    return staging.join_large(units, scores, INTERVIEW, "left").fillna(0, count_columns)


def _score_points(
    points: GpsPoints, lof_from: float
) -> tuple[DataFrame, DataFrame | None]:
    """Return the :func:`with_extreme_flags` rows with their ``detector``, and in-area location scores, if any."""
    is_inside = ~F.col("is_extreme")
    detector = F.col("detector")
    points_with_counts = groups.with_aggregates(
        with_extreme_flags(points), points.surveys, _inside=F.count_if(is_inside)
    )
    selected_detector = F.when(
        is_inside, F.when(F.col("_inside") < lof_from, "cof").otherwise("lof")
    )
    rows, uses_detector = staging.checkpoint_with_metrics(
        points_with_counts.withColumn("detector", selected_detector).drop("_inside"),
        **{name: F.bool_or(detector == name) for name in _OUTLIER_FACTOR_METHODS},
    )
    detector_names = [name for name in _OUTLIER_FACTOR_METHODS if uses_detector[name]]
    if not detector_names:
        return rows, None
    neighbourhoods = _build_neighbourhoods(
        rows.where(is_inside), [*SURVEY, "detector"], points
    )
    tasks = (
        partial(_OUTLIER_FACTOR_METHODS[name], neighbourhoods.where(detector == name))
        for name in detector_names
    )
    return rows, staging.union(staging.run_in_parallel(rows.sparkSession, *tasks))


def _build_neighbourhoods(
    rows: DataFrame, group_keys: Sequence[str], all_points: GpsPoints
) -> Neighbourhoods:
    locations = rows.groupBy(*group_keys, "x", "y").agg(
        F.count(F.lit(1)).alias("weight")
    )
    return Neighbourhoods.of(
        locations, group_keys, at_most=staging.known_row_count(all_points.rows)
    )
