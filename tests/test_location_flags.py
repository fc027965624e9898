"""Outlier flags are joined to a large table of GPS points without shuffling the whole table."""

import numpy as np
import pandas as pd

from fieldaudit import Settings
from fieldaudit.keys import ITEM
from fieldaudit.operators import staging
from fieldaudit.plans import locations
from tests.support import (
    assert_same_rows,
    configured,
    to_pandas,
    measure_shuffle_bytes,
    to_spark,
)


def test_only_points_at_flagged_locations_are_shuffled(spark):
    coordinates = np.random.default_rng(9).normal([12, 34], 0.1, (600, 2))
    coordinates[:150], coordinates[150:160], coordinates[160:163] = (
        coordinates[0],
        coordinates[150],
        0,
    )
    points = pd.DataFrame(coordinates, columns=["latitude", "longitude"]).assign(
        survey_name="main", accuracy=5.0
    )
    points.loc[599, "survey_name"] = "alone"
    items = to_spark(
        spark,
        points.assign(
            interview__id=points.index.astype(str), variable_name="gps", roster_level=""
        ),
    )
    expected = to_pandas(locations.location_checks(items, Settings())[1])
    assert expected.is_outlier.sum() > 20
    with configured(spark, {staging.SMALL_TABLE_ROWS: 0, staging.BROADCAST_ROWS: 20}):
        _, flagged_df = locations.location_checks(items, Settings())
        assert_same_rows(flagged_df, expected, ITEM)
        assert (
            measure_shuffle_bytes(flagged_df)
            < measure_shuffle_bytes(items.repartition(2, *ITEM)) / 2
        )
