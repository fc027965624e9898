"""Test that a large survey's centre and area are exact when only values near its quantiles are sorted."""

import numpy as np
import pandas as pd

from fieldaudit.keys import ITEM
from fieldaudit.operators import staging
from fieldaudit.plans import locations
from tests.support import assert_same_rows, configured, to_pandas, to_spark


def test_only_values_near_quantiles_are_binned(spark, checkpoints):
    coords = np.random.default_rng(8).standard_t(2, (6000, 2)) / 10 + [12, 34]
    coords[:300], coords[300:310], coords[4000:4800] = coords[0], 0, coords[4000]
    pdf = pd.DataFrame(coords, columns=["latitude", "longitude"]).assign(
        survey_name=np.repeat(["large", "tied", "pilot", "alone"], [4000, 1995, 4, 1]),
        accuracy=5.0,
    )
    items_df = to_spark(
        spark,
        pdf.assign(
            interview__id=pdf.index.astype(str), variable_name="gps", roster_level=""
        ),
    )
    expected = to_pandas(locations.with_extreme_flags(locations.GpsPoints.of(items_df)))
    with configured(spark, {staging.SMALL_TABLE_ROWS: 0}):
        assert_same_rows(
            locations.with_extreme_flags(locations.GpsPoints.of(items_df)),
            expected,
            ITEM,
            tolerance=0,
        )
    bin_counts = [count for schema, count in checkpoints if "weight" in schema]
    assert 0 < sum(bin_counts) < len(pdf) / 10
