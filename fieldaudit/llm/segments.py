"""Maximal scoring segments of a sequence and their statistical significance."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

_WALKS, _WALK_STEPS = 500, 2_000


class Segment(NamedTuple):
    """A segment spanning positive steps ``first`` to ``last``, with the cumulative score before and after it."""

    first: int
    last: int
    before: float
    after: float


def find_maximal_segments(
    positive_steps: Iterable[tuple[float, float]],
) -> list[Segment]:
    """Find all maximal scoring segments in linear time (Ruzzo and Tompa, 1999).

    Segments start and end with a positive step, so the input contains only those steps, each given as the
    cumulative score before and after it. Segments are not merged when their scores tie.
    """
    segments: list[Segment] = []
    nearest_lower: list[int] = []
    for index, (before, after) in enumerate(positive_steps):
        first, candidate = index, len(segments) - 1
        while True:
            while candidate >= 0 and segments[candidate].before >= before:
                candidate = nearest_lower[candidate]
            if candidate < 0 or segments[candidate].after >= after:
                break
            first = segments[candidate].first
            before = segments[candidate].before
            merge_start = candidate
            candidate = nearest_lower[merge_start]
            del segments[merge_start:], nearest_lower[merge_start:]
        segments.append(Segment(first, index, before, after))
        nearest_lower.append(candidate)
    return segments


def extreme_value_constant(background: np.ndarray, target: np.ndarray) -> float:
    """Estimate the constant K of Karlin and Altschul (1990) for the scores ``log(target / background)``.

    In n steps drawn from the background distribution, about ``K * n * exp(-s)`` segments score at least s.
    The series for K requires the probability that a random walk is on the opposite side of zero from its
    drift, which is estimated by seeded Monte Carlo simulation.
    """
    scores = np.log(target / background)
    kl_divergence = float(target @ scores)
    if kl_divergence <= 0:
        return 0.0
    rng = np.random.default_rng(0)

    def estimate_prob_negative(probs: np.ndarray) -> np.ndarray:
        return (
            rng.choice(scores, (_WALKS, _WALK_STEPS), p=probs).cumsum(axis=1) < 0
        ).mean(axis=0)

    tail_probs = estimate_prob_negative(target) + 1 - estimate_prob_negative(background)
    return min(
        float(
            np.exp(-2 * (tail_probs / np.arange(1, _WALK_STEPS + 1)).sum())
            / kl_divergence
        ),
        1.0,
    )
