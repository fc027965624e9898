"""Shifted Hilbert curves over randomly projected vectors, and exact top-k ranking of candidate blocks."""

from dataclasses import dataclass

import numpy as np

_AXES, _BITS = 10, 6
_SCORES_PER_BATCH = 1 << 20


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell (Skilling, 2004). ``cells`` has one row per axis."""
    axes = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = axis >> bit & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_mask | low_mask * is_set
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    axes ^= np.bitwise_xor.reduce(
        [(axes[-1] >> bit & 1) * ((1 << bit) - 1) for bit in range(bits)]
    )

    keys = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys


@dataclass(frozen=True)
class ShiftedCurves:
    """A set of Hilbert curves, each with a low-dimensional random projection and a random grid shift.

    Vectors are augmented with one extra coordinate so that they all have the maximum norm, ``longest``.
    This reduces maximum inner product search to nearest neighbour search.
    """

    longest: float
    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_norm: float, num_curves: int, seed: int
    ) -> "ShiftedCurves":
        """Centre and scale the projection axes so that the sample spans the grid."""
        rng = np.random.default_rng(seed)
        points = _project_to_sphere(sample, max_norm)
        projections = rng.standard_normal((num_curves, _AXES, points.shape[1]))
        stddevs = (projections @ points.T).std(axis=2, keepdims=True)
        projections /= np.where(stddevs > 1e-12, stddevs, 1)
        return cls(
            max_norm,
            points.mean(axis=0),
            projections,
            rng.uniform(0.25, 0.75, (num_curves, _AXES, 1)),
        )

    def keys(self, vectors: np.ndarray, are_queries: bool) -> np.ndarray:
        """Return the Hilbert keys, with one row per vector and one column per curve."""
        scale = (
            np.linalg.norm(vectors, axis=1, keepdims=True)
            if are_queries
            else self.longest
        )
        points = _project_to_sphere(vectors, scale) - self.centre
        # The tanh-scaled projections are roughly uniform on [0, 1] and cover half of each shifted grid axis.
        coordinates = (
            0.5 + 0.5 * np.tanh(0.85 * self.projections @ points.T) + self.shifts
        ) / 2
        return np.column_stack(
            [
                hilbert_keys(curve_coords * (1 << _BITS), _BITS)
                for curve_coords in coordinates
            ]
        )


def top_k_inner_products(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> list[np.ndarray]:
    """Return the query ids, vector ids and scores of each query's top ``k`` inner products, excluding self-matches.

    A matrix product selects the candidates. Its rounding error depends on the block, so candidates are
    rescored pairwise to give each pair the same score in any block. Ties are broken by the smaller id.
    """
    results = [(query_ids[:0], ids[:0], np.zeros(0))]
    if len(ids):
        batch_size = max(_SCORES_PER_BATCH // len(ids), 1)
        max_norm = np.linalg.norm(vectors, axis=1).max()
        for start in range(0, len(query_ids), batch_size):
            batch_ids = query_ids[start : start + batch_size]
            batch_queries = queries[start : start + batch_size]
            is_not_self = batch_ids[:, None] != ids
            approx_scores = np.where(is_not_self, batch_queries @ vectors.T, -np.inf)
            threshold = np.partition(approx_scores, max(len(ids) - k, 0), axis=1)[
                :, max(len(ids) - k, 0)
            ]
            threshold -= 1e-12 * max_norm * np.linalg.norm(batch_queries, axis=1)
            query_idx, vector_idx = np.nonzero(
                is_not_self & (approx_scores >= threshold[:, None])
            )
            scores = np.zeros(len(vector_idx))
            for query_component, vector_component in zip(batch_queries.T, vectors.T):
                scores += query_component[query_idx] * vector_component[vector_idx]
            order = np.lexsort([ids[vector_idx], -scores, query_idx])
            top_k_idx = order[
                np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
            ]
            results.append(
                (
                    batch_ids[query_idx[top_k_idx]],
                    ids[vector_idx[top_k_idx]],
                    scores[top_k_idx],
                )
            )
    return [np.concatenate(column) for column in zip(*results)]


def _project_to_sphere(vectors: np.ndarray, scale: np.ndarray | float) -> np.ndarray:
    scaled = vectors / scale
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )
