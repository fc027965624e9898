"""Check the tiled spatial operators against brute-force pairwise implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldaudit import Settings
from fieldaudit.keys import ITEM
from fieldaudit.operators import staging
from fieldaudit.operators.neighbours import Neighbourhoods
from fieldaudit.operators.reach import weights_in_reach
from fieldaudit.operators.tiles import Tiling
from fieldaudit.plans import locations
from fieldaudit.queries import locations as queries
from tests import brute_force
from tests.support import (
    assert_same_rows,
    configured,
    run_reference_query,
    get_dirty_data_folder,
    to_pandas,
    to_spark,
)

DEGREES_PER_METRE = 1 / 111_195


def make_planar_points() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    clusters = rng.uniform(-50, 50, (8, 2)).repeat(60, axis=0) + rng.normal(
        0, 0.3, (480, 2)
    )
    return {
        "villages": np.vstack(
            [
                clusters,
                clusters[:1].repeat(40, axis=0),
                clusters[5:15],
                [[900.0, -700.0]],
            ]
        ),
        "lattice": np.array(
            [[x, y] for x in range(12) for y in range(12)], dtype=float
        ),
        "wall": np.array([[1000.0, y / 8] for y in range(80)] + [[0.0, 0.0]]),
        "few": np.array([[0.0, 0.0], [0.0, 0.0], [3.0, 4.0]]),
        "alone": np.array([[1.0, 1.0]]),
    }


@pytest.fixture(scope="module")
def places(spark):
    points = pd.concat(
        pd.DataFrame({"g": g, "x": p[:, 0], "y": p[:, 1]})
        for g, p in make_planar_points().items()
    )
    return to_spark(spark, points.value_counts().rename("weight").reset_index())


@pytest.fixture(scope="module")
def fixes() -> pd.DataFrame:
    rng = np.random.default_rng(4)
    coordinates = [
        np.array([12.0, 34.0]) + rng.normal(0, 2 * DEGREES_PER_METRE, (150, 2)),
        np.array([12.0, 34.0]) + rng.normal(0, 150 * DEGREES_PER_METRE, (400, 2)),
        np.array(
            [
                [-17.0, 179.99995],
                [-17.0, -179.99995],
                [0, 0],
                [0, 0],
                [5, 0],
                [90, 10],
                [90, -120],
            ]
        ),
        np.array(
            [
                [40, 9],
                [40 + 19.99 * DEGREES_PER_METRE, 9],
                [41, 9],
                [41 + 20.01 * DEGREES_PER_METRE, 9],
            ]
        ),
    ]
    points = pd.DataFrame(
        np.vstack(coordinates), columns=["latitude", "longitude"]
    ).assign(survey_name="main")
    points["accuracy"] = rng.choice(
        [np.nan, -3, 4, 12, 30, 5000], len(points), p=[0.1, 0.1, 0.3, 0.3, 0.19, 0.01]
    )
    points = pd.concat(
        [points, points[:1].assign(survey_name="other")], ignore_index=True
    )
    return points.assign(
        interview__id=points.index.astype(str), variable_name="gps", roster_level=""
    )


def test_outlier_factors_match_brute_force(places, any_size):
    neighbourhoods = Neighbourhoods.of(places, ["g"])
    for result, reference_fn, distance_column in (
        (neighbourhoods.local_outlier_factor(), brute_force.lof, "k_distance"),
        (neighbourhoods.connectivity_factor(), brute_force.cof, "chain_distance"),
    ):
        expected = pd.concat(
            pd.DataFrame(
                dict(
                    zip(
                        ["g", "x", "y", distance_column, "score"],
                        [g, *points.T, *reference_fn(points)],
                    )
                )
            )
            for g, points in make_planar_points().items()
        )
        key_columns = ["g", "x", "y"]
        assert_same_rows(
            result.drop("weight"), expected.drop_duplicates(key_columns), key_columns
        )


def test_bounding_box_weight_sums_match_brute_force_in_dense_cluster():
    rng = np.random.default_rng(6)
    columns = [
        rng.normal(6371, 0.015, (3000, 2)),
        np.zeros(3000),
        rng.choice([0.005, 0.02], 3000),
    ]
    points = np.column_stack([*columns, rng.integers(1, 9, 3000)])
    distances = np.linalg.norm(points[:, None, :3] - points[:, :3], axis=2)
    pair_weights = (distances <= points[:, 3:4] + points[:, 3]) * points[:, 4]
    assert (sum(weights_in_reach(points)) == pair_weights.sum(axis=1)).all()
    left_sums, right_sums = weights_in_reach(points[:1000], points[1000:])
    assert (left_sums == pair_weights[:1000, 1000:].sum(axis=1)).all() and (
        right_sums == pair_weights[1000:, :1000].sum(axis=1)
    ).all()


@pytest.mark.parametrize(
    ("detector", "lof_from"), [("by_size", 10_000), ("lof", 0), ("cof", np.inf)]
)
def test_local_outlier_detector_is_configurable(
    spark, fixes, monkeypatch, detector, lof_from
):
    def capture_lof_threshold(points, contamination, lof_threshold):
        lof_thresholds.append(lof_threshold)
        return points.rows.withColumns(
            dict.fromkeys(["is_outlier", "is_extreme"], F.lit(False))
        )

    lof_thresholds = []
    monkeypatch.setattr(locations, "with_local_outliers", capture_lof_threshold)
    locations.location_checks(to_spark(spark, fixes), Settings(gps_detector=detector))
    assert lof_thresholds == [lof_from]


def test_no_tile_exceeds_its_capacity(spark, places):
    with configured(spark, {staging.POINTS_PER_TILE: 25}):
        tiling = Tiling.of(places, ["g"], ["x", "y"], root=F.lit(0))
    tile_sizes = to_pandas(tiling.places).groupby(["g", "tile"]).size()
    assert tile_sizes.max() <= 25 and tile_sizes.sum() == places.count()
    assert len(tiling.levels) > 2


def add_nearby_point_counts(points: pd.DataFrame) -> pd.DataFrame:
    def add_proximity_columns(survey: pd.DataFrame) -> pd.DataFrame:
        accuracy = survey.accuracy.fillna(0).clip(lower=0).to_numpy()
        euclidean_metres = 1000 * brute_force.pairwise_distances(
            brute_force.to_cartesian(survey.latitude, survey.longitude)
        )
        haversine_metres = brute_force.pairwise_haversine_metres(
            survey.latitude, survey.longitude
        )
        return survey.assign(
            proximity_count=(euclidean_metres <= 10 + accuracy[:, None] + accuracy).sum(
                axis=1
            )
            - 1,
            is_too_close=(haversine_metres < 20).sum(axis=1) > 1,
        )

    return pd.concat(
        add_proximity_columns(survey) for _, survey in points.groupby("survey_name")
    )


@pytest.mark.parametrize(
    ("operator", "column"),
    [
        (locations.with_proximity, "proximity_count"),
        (locations.with_too_close, "is_too_close"),
    ],
)
def test_range_joins_match_brute_force(spark, fixes, any_size, operator, column):
    result = operator(locations.GpsPoints.of(to_spark(spark, fixes)))
    assert_same_rows(
        result.select(*ITEM, column), add_nearby_point_counts(fixes)[[*ITEM, column]]
    )


def test_detector_is_selected_by_survey_size(spark, fixes):
    result = to_pandas(
        locations.with_local_outliers(
            locations.GpsPoints.of(to_spark(spark, fixes)), 0.11, lof_from=100
        )
    )
    assert result.is_zero.sum() == 2 and result[result.is_extreme].detector.isna().all()
    non_extreme = result[~result.is_extreme & (result.survey_name == "main")]
    assert set(non_extreme.detector) == {"lof"}
    assert non_extreme.local_score.to_numpy() == pytest.approx(
        brute_force.lof(non_extreme[["x", "y"]].to_numpy())[1]
    )
    (single_point,) = result[result.survey_name == "other"].itertuples()
    assert (
        single_point.detector == "cof"
        and np.isnan(single_point.local_score)
        and not single_point.is_outlier
    )


@pytest.fixture(scope="module")
def recorded() -> pd.DataFrame:
    """Return the test dataset's GPS points with all expected location results, computed by brute force."""
    points = run_reference_query("gps_points", get_dirty_data_folder()).merge(
        run_reference_query("gps_extreme_outliers", get_dirty_data_folder())
    )
    points = add_nearby_point_counts(points).assign(detector=None, is_outlier=False)
    for _, survey in points[~points.is_extreme].groupby("survey_name"):
        coordinates = survey[["x", "y"]].to_numpy()
        chain_distances, scores = brute_force.cof(coordinates)
        result_columns = [
            "k_distance_km",
            "lof_score",
            "chain_distance_km",
            "cof_score",
            "local_score",
        ]
        points.loc[survey.index, result_columns] = np.column_stack(
            [*brute_force.lof(coordinates), chain_distances, scores, scores]
        )
        points.loc[survey.index, "detector"] = "cof"
        points.loc[survey.index, "is_outlier"] = scores > brute_force.threshold(
            scores, 0.11
        ) * (1 + 1e-9)
    return points
