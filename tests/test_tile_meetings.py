"""Test that cross-tile neighbour counts shuffle only the points near tile boundaries."""

import numpy as np
import pandas as pd

from fieldaudit.operators import staging
from fieldaudit.operators.proximity import count_within_reach
from tests.support import assert_same_rows, configured, measure_shuffle_bytes, to_spark


def test_tile_is_not_replicated_for_every_neighbour(spark):
    rng = np.random.default_rng(7)
    coords = rng.random((3000, 3))
    radii = rng.choice([0.02, 0.3], 3000, p=[0.99, 0.01])
    pdf = pd.DataFrame(coords, columns=["x", "y", "z"]).assign(reach=radii, g="survey")
    is_neighbour = (
        np.linalg.norm(coords[:, None] - coords, axis=2) <= radii[:, None] + radii
    )
    points_df = to_spark(spark, pdf)
    with configured(spark, {staging.POINTS_PER_TILE: 100}):
        counts_df = count_within_reach(points_df, ["g"], "others")
        assert_same_rows(
            counts_df, pdf.assign(others=is_neighbour.sum(axis=1) - 1), ["x"]
        )
        assert measure_shuffle_bytes(counts_df) < 5 * measure_shuffle_bytes(
            points_df.repartition(2, "x")
        )
