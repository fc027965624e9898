"""Brute-force reference detectors that follow the original papers, written for clarity and a few thousand points."""

import math
from fractions import Fraction

import numpy as np

EPSILON = 1e-10


def threshold(scores, contamination: float) -> float:
    """Return the ``1 - contamination`` quantile of the scores, using lower interpolation."""
    return np.sort(scores)[
        math.floor((len(scores) - 1) * (1 - Fraction(str(contamination))))
    ]


def ecod_scores(values: np.ndarray) -> np.ndarray:
    """Return the negative log of each value's smaller empirical tail probability."""
    tail_counts = [
        min((values <= value).sum(), (values >= value).sum()) for value in values
    ]
    return np.log(len(values) / np.array(tail_counts))


def max_rolling_median(scores: np.ndarray) -> float:
    """Compute the automatic threshold as the maximum rolling median of the scores."""
    score_range = np.ptp(scores)
    half_window = (
        round(len(scores) * (scores.std() / score_range if score_range else 0)) // 2
    )
    padded = np.pad(scores, half_window, constant_values=scores.min())
    return max(
        np.median(padded[i : i + 2 * half_window + 1]) for i in range(len(scores))
    )


def to_cartesian(latitude, longitude) -> np.ndarray:
    """Convert latitude and longitude to Cartesian x, y and z in kilometres."""
    lat_rad = np.radians(latitude)
    lon_rad = np.radians(longitude)
    xy_radius = 6371 * np.cos(lat_rad)
    return np.column_stack(
        [
            xy_radius * np.cos(lon_rad),
            xy_radius * np.sin(lon_rad),
            6371 * np.sin(lat_rad),
        ]
    )


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distance matrix."""
    return np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))


def pairwise_haversine_metres(latitude, longitude) -> np.ndarray:
    """Return the pairwise haversine distance matrix in metres."""
    lat_rad = np.radians(np.asarray(latitude))
    lon_rad = np.radians(np.asarray(longitude))
    lon_term = (
        np.cos(lat_rad)[:, None]
        * np.cos(lat_rad)
        * np.sin((lon_rad[:, None] - lon_rad) / 2) ** 2
    )
    return (
        2
        * 6_371_000
        * np.arcsin(
            np.sqrt(
                (np.sin((lat_rad[:, None] - lat_rad) / 2) ** 2 + lon_term).clip(0, 1)
            )
        )
    )


def neighbours(points: np.ndarray, k: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Return the distance matrix and each point's k nearest neighbours, breaking ties by x and then y."""
    distances = pairwise_distances(points)
    sorted_indices = [
        np.lexsort((points[:, 1], points[:, 0], row)) for row in distances
    ]
    return distances, np.array(
        [indices[indices != i][:k] for i, indices in enumerate(sorted_indices)]
    )


def lof(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's k-distance and local outlier factor."""
    if len(points) == 1:
        return np.array([np.nan]), np.array([np.nan])
    distances, knn_indices = neighbours(points)
    knn_distances = np.take_along_axis(distances, knn_indices, axis=1)
    k_distance = knn_distances[:, -1]
    density = 1 / (
        np.maximum(knn_distances, k_distance[knn_indices]).mean(axis=1) + EPSILON
    )
    return k_distance, density[knn_indices].mean(axis=1) / density


def cof(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's average chaining distance and connectivity-based outlier factor."""
    if len(points) == 1:
        return np.array([np.nan]), np.array([np.nan])
    distances, knn_indices = neighbours(points)
    k = knn_indices.shape[1]
    chain_distances = np.zeros(len(points))
    for i in range(len(points)):
        chain = [i]
        remaining = sorted(knn_indices[i], key=lambda j: tuple(points[j]))
        for step in range(1, k + 1):
            edge_costs = distances[np.ix_(remaining, chain)].min(axis=1)
            chain_distances[i] += edge_costs.min() * 2 * (k + 1 - step) / (k * (k + 1))
            chain.append(remaining.pop(edge_costs.argmin()))
    return chain_distances, (chain_distances + EPSILON) / (
        chain_distances[knn_indices].mean(axis=1) + EPSILON
    )


def inne_scores(values: np.ndarray, queries, n_estimators: int = 1500) -> np.ndarray:
    """Estimate each query's expected iNNE isolation score by averaging over random samples of 8 centres."""
    rng = np.random.default_rng(1)
    score_sums = np.zeros(len(queries))
    for _ in range(n_estimators):
        centres = rng.choice(values, 8, replace=False)
        distances = np.abs(centres[:, None] - centres) + np.diag([np.inf] * 8)
        radius, nearest = distances.min(axis=1), distances.argmin(axis=1)
        for query_index, query in enumerate(queries):
            covering = [i for i in range(8) if abs(query - centres[i]) <= radius[i]]
            smallest = min(covering, key=radius.__getitem__, default=None)
            radius_ratio = (
                0
                if smallest is None
                else (radius[nearest[smallest]] + EPSILON)
                / (radius[smallest] + EPSILON)
            )
            score_sums[query_index] += 1 - radius_ratio
    return score_sums / n_estimators


def isolation_forest_scores(points: np.ndarray, n_estimators: int = 200) -> np.ndarray:
    """Return each point's isolation forest anomaly score, building the trees recursively."""
    rng = np.random.default_rng(1)
    sample_size = min(256, len(points))

    def average_path_length(n: int) -> float:
        return (
            2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else n - 1
        )

    def compute_path_lengths(
        sample: np.ndarray, queries: np.ndarray, max_depth: int
    ) -> np.ndarray:
        varying_columns = np.flatnonzero(np.ptp(sample, axis=0) > 0)
        if not max_depth or not len(varying_columns):
            return np.full(len(queries), float(average_path_length(len(sample))))
        column = rng.choice(varying_columns)
        split_value = rng.uniform(sample[:, column].min(), sample[:, column].max())
        result = np.empty(len(queries))
        for compare in (np.less_equal, np.greater):
            mask = compare(queries[:, column], split_value)
            result[mask] = 1 + compute_path_lengths(
                sample[compare(sample[:, column], split_value)],
                queries[mask],
                max_depth - 1,
            )
        return result

    samples = (
        points[rng.choice(len(points), sample_size, replace=False)]
        for _ in range(n_estimators)
    )
    path_lengths = [
        compute_path_lengths(sample, points, math.ceil(math.log2(sample_size)))
        for sample in samples
    ]
    return 2 ** (-np.mean(path_lengths, axis=0) / average_path_length(sample_size))


def mahalanobis_distances(points: np.ndarray) -> np.ndarray:
    """Return each point's Mahalanobis distance from the mean, ignoring zero-variance directions."""
    features = points[:, np.ptp(points, axis=0) > 0]
    if not features.size:
        return np.zeros(len(points))
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    inverse_covariance = np.linalg.pinv(scaled.T @ scaled / len(scaled), rcond=1e-9)
    return np.sqrt(np.einsum("ij,jk,ik->i", scaled, inverse_covariance, scaled).clip(0))


def box_cox_log_likelihood(shifted_values: np.ndarray, power: float) -> float:
    """Return the mean Box-Cox log-likelihood for the given power parameter."""
    log_values = np.log(shifted_values)
    centred = log_values - log_values.mean()
    transformed = np.expm1(power * centred) / power if power else centred
    return -log_values.mean() - np.log(transformed.var()) / 2


def auc(scores, labels) -> float:
    """Return the ROC AUC: the fraction of positive-negative pairs ranked correctly, with ties counting half."""
    scores = np.asarray(scores, dtype=float)
    labels = np.asarray(labels, dtype=bool)
    margins = scores[labels][:, None] - scores[~labels]
    return (np.sign(margins).mean() + 1) / 2 if margins.size else np.nan


def rescaled(values):
    """Min-max scale values to the range 0 to 100, returning zeros if they are all equal."""
    return (values - values.min()) / ((values.max() - values.min()) or 1) * 100
