"""Tests for detectors that can't be expressed in SQL: forests, nearest-neighbour ensembles, chains and PCA."""

import numpy as np
import pandas as pd
import pytest

from fieldaudit.keys import QUESTION
from fieldaudit.operators import inne
from fieldaudit.operators.histogram import Histogram
from fieldaudit.queries import scores
from tests import brute_force
from tests.support import to_pandas, to_spark


def make_point_cloud(num_points: int) -> pd.DataFrame:
    points = np.random.default_rng(5).standard_t(3, (num_points, 3))
    return pd.DataFrame(points, columns=list("abc")).assign(
        g="cloud", id=range(num_points)
    )


def test_inne_scores_approximate_brute_force_scores(spark):
    jumps = np.repeat([-20.0, -3, -1, 0, 1, 2, 5, 40], [1, 12, 30, 150, 40, 9, 6, 1])
    histogram = Histogram.of(
        to_spark(spark, pd.DataFrame({"g": "g", "v": jumps})), "v", ["g"]
    )
    bins = to_pandas(inne.isolation_scores(histogram, seed=42))
    assert bins.score.to_numpy() == pytest.approx(
        brute_force.inne_scores(jumps, bins.value), abs=0.12
    )


def assert_scores_match_flag_rates(result, score_col, items, outlier_labels, value_col):
    flags = (
        items.merge(outlier_labels, "left", [*QUESTION, value_col])
        .set_index("interview__id")
        .is_outlier.eq(True)
    )
    units = to_pandas(result).set_index("interview__id")
    flag_rates = flags.groupby(level=0).mean().reindex(units.index, fill_value=0)
    assert units[score_col].to_numpy() == pytest.approx(flag_rates.to_numpy())
    assert flag_rates.max() > 0
