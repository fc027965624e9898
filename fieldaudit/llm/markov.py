"""Forward and forward-backward algorithms for hidden Markov models, vectorised across sequences."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM defined by its initial state, transition and emission probabilities."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, symbol_prior: np.ndarray
    ) -> "HiddenMarkovModel":
        """Build a model from counts in the :meth:`expected_counts` layout, smoothed with pseudo-counts."""
        start, transition, emission = np.split(counts, [1, 1 + len(counts)], axis=1)
        tables = start[:, 0] + 1, transition + 1, emission + symbol_prior
        return cls(*(table / table.sum(axis=-1, keepdims=True) for table in tables))

    def log10_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each sequence's log10 likelihood over all state paths, using the scaled forward algorithm."""
        order = np.argsort(-np.diff(bounds), kind="stable")
        log_likelihoods = np.zeros(len(order))
        state_probs = self.start[:, None]
        for observations in _iter_time_steps(symbols, bounds, order):
            joint = state_probs[:, : len(observations)] * self.emission.take(
                observations, axis=1
            )
            scale = joint.sum(axis=0)
            log_likelihoods[: len(observations)] += np.log10(scale)
            state_probs = self.transition.T @ (joint / scale)
        return log_likelihoods[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Run the Baum-Welch E-step. Returns one row per state: start, transition, then emission counts."""
        tables = self.start, self.transition, self.emission
        start, transition, emission = (table.astype(np.float32) for table in tables)
        steps = list(
            _iter_time_steps(
                symbols, bounds, np.argsort(-np.diff(bounds), kind="stable")
            )
        )

        posteriors = []
        scaled_likelihoods = []
        state_probs = start[:, None]
        for observations in steps:
            likelihood = emission.take(observations, axis=1)
            joint = state_probs[:, : len(observations)] * likelihood
            scale = joint.sum(axis=0)
            posteriors.append(joint / scale)
            scaled_likelihoods.append(likelihood / scale)
            state_probs = transition.T @ posteriors[-1]

        # Backward pass: condition each step on the later observations in its sequence.
        transition_weights = np.zeros(transition.shape)
        for step in range(len(steps) - 2, -1, -1):
            next_likelihood = scaled_likelihoods.pop()
            active = np.s_[:, : next_likelihood.shape[1]]
            transition_weights += posteriors[step][active] @ next_likelihood.T
            backward = transition @ next_likelihood
            posteriors[step][active] *= backward
            scaled_likelihoods[step][active] *= backward

        observations = np.concatenate(steps).astype(np.intp)
        emission_counts = [
            np.bincount(observations, weights, emission.shape[1])
            for weights in np.hstack(posteriors)
        ]
        return np.column_stack(
            [
                posteriors[0].sum(axis=1),
                transition_weights * self.transition,
                np.array(emission_counts),
            ]
        )


def first_counts(
    symbols: np.ndarray, bounds: np.ndarray, states: int, alphabet: int
) -> np.ndarray:
    """Build initial counts that mostly keep each sequence in one state, chosen by its most frequent symbol.

    Random initialisation takes dozens of iterations to separate the states, and each one scans the corpus.
    """
    counts = np.zeros((states, 1 + states + alphabet))
    for sequence in np.split(symbols[bounds[0] : bounds[-1]], bounds[1:-1] - bounds[0]):
        unique_symbols, frequencies = np.unique(sequence, return_counts=True)
        state = (
            unique_symbols[np.argmax(frequencies * (unique_symbols < alphabet - 2))]
            % states
        )
        counts[state, 0] += 1
        counts[state, 1 : 1 + states] += 0.05 * len(sequence) / states
        counts[state, 1 + state] += len(sequence)
        counts[state, 1 + states :][unique_symbols] += frequencies
    return counts


def _iter_time_steps(
    symbols: np.ndarray, bounds: np.ndarray, longest_first: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the symbols at each time step for all sequences that have not yet ended."""
    starts = bounds[:-1][longest_first]
    lengths = np.diff(bounds)[longest_first]
    for step, n_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    ):
        yield symbols[starts[:n_active] + step]
