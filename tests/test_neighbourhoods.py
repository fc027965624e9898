"""Computing outlier factors across tiles shuffles points rather than their neighbour lists."""

import numpy as np
import pandas as pd

from fieldaudit.operators import staging
from fieldaudit.operators.neighbours import Neighbourhoods
from tests import brute_force
from tests.support import assert_same_rows, configured, to_spark


def test_neighbour_lists_are_not_checkpointed(spark, checkpoints):
    coordinates = np.random.default_rng(8).uniform(0, 1, (600, 2))
    points = pd.DataFrame(
        {"g": "one", "x": coordinates[:, 0], "y": coordinates[:, 1], "weight": 1}
    )
    with configured(spark, {staging.POINTS_PER_TILE: 200, staging.BROADCAST_ROWS: 20}):
        neighbourhoods = Neighbourhoods.of(to_spark(spark, points), ["g"])
        k_distance, score = brute_force.lof(coordinates)
        assert_same_rows(
            neighbourhoods.local_outlier_factor(),
            points.assign(k_distance=k_distance, score=score),
            ["x", "y"],
        )
        k_distance_df = neighbourhoods.places.selectExpr(
            "x", "neighbours[19].distance AS k_distance"
        )
        assert_same_rows(
            k_distance_df, points[["x"]].assign(k_distance=k_distance), ["x"]
        )
    assert not any("array<struct" in schema for schema, _ in checkpoints)
