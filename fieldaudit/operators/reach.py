"""Count points within reach of each other inside a task, pruning by bounding box before comparing pairs."""

from typing import NamedTuple

import numpy as np

from fieldaudit.operators.tiles import iter_spatial_blocks, euclidean_norms

# Number of points compared with a block at a time, which keeps the matrix products in the CPU cache.
_POINTS_PER_BLOCK = 512
_SIGNS = np.array([1.0, 1.0, 1.0, -1.0])


class _Blocks(NamedTuple):
    """Points as matrix columns, sorted by ``order`` into spatial blocks, with each block's start, size and bounds."""

    order: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    low: np.ndarray
    high: np.ndarray


def weights_in_reach(
    points: np.ndarray, others: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total weight of ``others`` within reach of each of ``points``, and vice versa.

    Each row holds ``x``, ``y``, ``z``, reach and weight. Without ``others`` this is a self-join that counts each
    pair once, and the two results sum to the weight within each point's reach, including its own.
    """
    left = _build_blocks(points)
    right = left if others is None else _build_blocks(others)
    left_sums = np.zeros(len(left.order))
    right_sums = np.zeros(len(right.order))
    right_block_sums = np.zeros(len(right.sizes))
    block_weights = np.add.reduceat(right.weights, right.starts)
    for block, (start, size) in enumerate(zip(left.starts, left.sizes)):
        rows = slice(start, start + size)
        box = (left.low[:, block], left.high[:, block])
        is_candidate, is_covered = _check_box_reach(*box, right.low, right.high)
        if others is None:
            is_candidate[: block + 1] = is_covered[: block + 1] = False
            left_sums[rows] = _sum_pairwise_weights(left, rows, left, rows)[0]
        candidate_rows = np.flatnonzero(
            np.repeat(is_candidate & ~is_covered, right.sizes)
        )
        candidates = right.places.take(candidate_rows, axis=1)
        may_reach, reaches_all = _check_box_reach(*box, candidates, candidates)
        covered_rows = candidate_rows[reaches_all]
        boundary_rows = candidate_rows[may_reach & ~reaches_all]

        left_partial, right_partial = _sum_pairwise_weights(
            left, rows, right, boundary_rows
        )
        left_sums[rows] += (
            block_weights[is_covered].sum()
            + right.weights[covered_rows].sum()
            + left_partial
        )
        right_block_sums[is_covered] += left.weights[rows].sum()
        right_sums[covered_rows] += left.weights[rows].sum()
        right_sums[boundary_rows] += right_partial
    right_sums += np.repeat(right_block_sums, right.sizes)
    return left_sums[left.order.argsort()].astype(np.int64), right_sums[
        right.order.argsort()
    ].astype(np.int64)


def rows_near_box(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the row indices of points that may be within reach of a point in the bounding box."""
    coords = points[:, :-1].T
    return np.flatnonzero(_check_box_reach(low, high, coords, coords)[0])


def _build_blocks(points: np.ndarray) -> _Blocks:
    blocks = list(iter_spatial_blocks(points[:, :-1]))
    order = np.concatenate(blocks)
    sizes = np.array([len(block) for block in blocks])
    columns = np.ascontiguousarray(points[order].T)
    starts = sizes.cumsum() - sizes
    bounds = (
        ufunc.reduceat(columns[:-1], starts, axis=1)
        for ufunc in (np.minimum, np.maximum)
    )
    return _Blocks(order, columns[:-1], columns[-1], starts, sizes, *bounds)


def _check_box_reach(
    low: np.ndarray, high: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compare one bounding box with many, returning whether any point pair may be in reach and whether all are."""
    min_dist = euclidean_norms(
        np.maximum(np.maximum(lows[a] - high[a], low[a] - highs[a]), 0)
        for a in range(3)
    )
    max_dist = euclidean_norms(
        np.maximum(highs[a] - low[a], high[a] - lows[a]) for a in range(3)
    )
    return min_dist <= high[3] + highs[3], max_dist <= low[3] + lows[3]


def _sum_pairwise_weights(
    left: _Blocks, left_rows: slice, right: _Blocks, right_rows: np.ndarray | slice
) -> tuple[np.ndarray, ...]:
    """Return, for each selected point on either side, the total weight in reach on the other side.

    One matrix product compares squared distances with squared sums of reaches. The expanded form is only
    numerically accurate near the origin, so the block is translated there first.
    """
    origin = np.append(left.places[:3, left_rows.start], 0)[:, None]
    lhs = left.places[:, left_rows] - origin
    rhs = right.places[:, right_rows] - origin
    lhs = np.vstack([lhs, np.ones(lhs.shape[1]), -_SIGNS @ lhs**2 / 2]).T
    rhs = np.vstack([rhs, -_SIGNS @ rhs**2 / 2, np.ones(rhs.shape[1])])
    weights = right.weights[right_rows]
    left_sums = np.zeros(len(lhs))
    right_sums = np.empty(len(weights))
    for start in range(0, len(weights), _POINTS_PER_BLOCK):
        chunk = slice(start, start + _POINTS_PER_BLOCK)
        in_reach = (lhs @ rhs[:, chunk] >= 0).astype(np.float64)
        left_sums += in_reach @ weights[chunk]
        right_sums[chunk] = left.weights[left_rows] @ in_reach
    return left_sums, right_sums
