"""Automatic thresholding batches scores into arrays instead of checkpointing one row per score."""

import numpy as np
import pandas as pd
import pytest

from fieldaudit.operators import staging
from fieldaudit.operators.median_filter import max_running_median
from tests import brute_force
from tests.support import configured, to_spark


def test_max_running_median_processes_large_and_small_groups_in_chunks(
    spark, checkpoints
):
    rng = np.random.default_rng(5)
    groups = {"large": rng.gamma(2, size=1500), "small": rng.gamma(2, size=90)}
    scores = pd.concat(
        pd.DataFrame({"g": g, "n": range(len(v)), "v": v}) for g, v in groups.items()
    )
    with configured(spark, {staging.ROWS_PER_TASK: 100}):
        actual = max_running_median(
            to_spark(spark, scores.sample(frac=1, random_state=1)), "v", ["g"], ["n"]
        )
        assert dict(actual.collect()) == {
            g: brute_force.max_rolling_median(v) for g, v in groups.items()
        }
    assert max(row_count for _, row_count in checkpoints) < len(scores) / 10


@pytest.mark.parametrize("rows", [0, 1, 400_001, 10**9])
def test_partition_count_scales_with_row_count(spark, rows):
    num_partitions = staging.partitions_for(spark.range(1), rows)
    assert (
        rows / num_partitions <= 400_000
        and num_partitions % spark.sparkContext.defaultParallelism == 0
    )
