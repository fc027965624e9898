"""Isolation by nearest-neighbour ensembles (iNNE; Bandaragoda et al., 2018), in one dimension."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldaudit.operators import staging
from fieldaudit.operators.arrow import to_float_array, build_result_schema
from fieldaudit.operators.histogram import Histogram

_DISTANCE_EPSILON = 1e-10


def isolation_scores(
    histogram: Histogram, seed: int, num_samples: int = 200, sample_size: int = 8
) -> DataFrame:
    """Return the bins with an isolation ``score`` from 0 (inlier) to 1 (outlier).

    Each task processes a group's bins rather than its raw rows. This suits low-cardinality values,
    such as jumps through a questionnaire, where the number of bins doesn't grow with the data.
    """

    def score_group(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("value")
        values = to_float_array(bins, "value")
        cumulative_weights = np.cumsum(bins["weight"].to_numpy())
        indices = _sample_row_indices(
            np.random.default_rng(seed),
            int(cumulative_weights[-1]),
            num_samples,
            sample_size,
        )
        scores = _score(
            values, values[np.searchsorted(cumulative_weights, indices, side="right")]
        )
        return bins.append_column("score", pa.array(scores))

    bins = staging.checkpoint(histogram.bins.select(*histogram.by, "value", "weight"))
    schema = build_result_schema(bins, bins.columns, "score double")
    return (
        staging.spread(bins, histogram.by)
        .groupBy(*histogram.by)
        .applyInArrow(score_group, schema)
    )


def _sample_row_indices(
    rng: np.random.Generator, num_rows: int, num_samples: int, sample_size: int
) -> np.ndarray:
    """Sample row indices without replacement using Floyd's algorithm, vectorised across samples."""
    samples = np.empty((num_samples, 0), dtype=np.int64)
    for max_index in range(max(num_rows - sample_size, 0), num_rows):
        candidate = rng.integers(max_index + 1, size=(num_samples, 1))
        is_duplicate = (samples == candidate).any(axis=1, keepdims=True)
        samples = np.hstack([samples, np.where(is_duplicate, max_index, candidate)])
    return samples


def _score(values: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each value's mean isolation score across samples. Each row of ``centres`` is one sample."""
    sample_size = centres.shape[1]
    if sample_size < 2:
        return np.zeros(len(values))
    distances = np.abs(centres[:, :, None] - centres[:, None, :])
    distances[:, range(sample_size), range(sample_size)] = np.inf
    radius = distances.min(axis=2)
    neighbour_radius = np.take_along_axis(radius, distances.argmin(axis=2), axis=1)
    isolation = 1 - (neighbour_radius + _DISTANCE_EPSILON) / (
        radius + _DISTANCE_EPSILON
    )

    def mean_isolation(value: float) -> float:
        covering_radii = np.where(np.abs(centres - value) <= radius, radius, np.inf)
        sample_scores = np.take_along_axis(
            isolation, covering_radii.argmin(axis=1, keepdims=True), axis=1
        )
        return np.where(
            np.isinf(covering_radii.min(axis=1)), 1.0, sample_scores[:, 0]
        ).mean()

    return np.array([mean_isolation(value) for value in values])
