"""Probabilistic automata for string formats, inferred by state merging (Carrasco and Oncina, 1994)."""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np

# End-of-string symbol, which follows the last byte.
END_SYMBOL = 256


@dataclass(eq=False, slots=True)
class _State:
    counts: Counter = field(default_factory=Counter)
    children: dict[int, "_State"] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """Log-probability and transition tables, indexed by state and symbol. The initial state is 0."""

    log_probabilities: np.ndarray
    next_states: np.ndarray

    @classmethod
    def infer(cls, examples: Iterable[str], significance: float = 0.05) -> "Automaton":
        """Infer an automaton by merging prefix tree states unless a Hoeffding test distinguishes their suffix distributions.

        The most frequent frontier state is processed first. Its parent is the first merge candidate, since
        low-count states are compatible with any state and formats mostly repeat one character class.
        """
        states = [_build_prefix_tree(sorted(examples))]
        while frontier := [
            (s, c)
            for s in states
            for c, child in s.children.items()
            if child not in states
        ]:
            parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
            state = parent.children[symbol]
            merge_target = next(
                (
                    candidate
                    for candidate in (parent, *reversed(states))
                    if _are_states_compatible(candidate, state, significance)
                ),
                None,
            )
            if merge_target:
                parent.children[symbol] = merge_target
                _merge_states(merge_target, state)
            else:
                states.append(state)

        # Unseen symbols are self-loops, with probabilities smoothed by the format's overall symbol frequencies.
        counts = np.zeros((len(states), END_SYMBOL + 1))
        next_states = np.repeat(np.arange(len(states))[:, None], END_SYMBOL + 1, axis=1)
        for state_id, state in enumerate(states):
            counts[state_id, list(state.counts)] = list(state.counts.values())
            next_states[state_id, list(state.children)] = [
                states.index(c) for c in state.children.values()
            ]
        prior_counts = counts.sum(axis=0) + 0.1
        counts += prior_counts / prior_counts.sum()
        return cls(np.log(counts / counts.sum(axis=1, keepdims=True)), next_states)

    def log_likelihoods(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the log probability of each byte string, vectorising each transition across all strings."""
        order = np.argsort(-np.diff(offsets))
        starts = offsets[:-1][order]
        lengths = np.diff(offsets)[order]
        totals = np.zeros(len(order))
        states = np.zeros(len(order), np.intp)
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            transitions = states[:num_active], data[starts[:num_active] + step]
            totals[:num_active] += self.log_probabilities[transitions]
            states[:num_active] = self.next_states[transitions]
        return (totals + self.log_probabilities[states, END_SYMBOL])[np.argsort(order)]


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example.encode():
            state.counts[symbol] += 1
            state = state.children.setdefault(symbol, _State())
        state.counts[END_SYMBOL] += 1
    return root


def _are_states_compatible(
    merge_target: _State, subtree: _State, significance: float
) -> bool:
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    stack = [(merge_target, subtree)]
    while stack:
        a, b = stack.pop()
        n_a, n_b = a.counts.total(), b.counts.total()
        tolerance = hoeffding_factor * (n_a**-0.5 + n_b**-0.5)
        if tolerance < 1:
            if any(
                abs(a.counts[s] / n_a - b.counts[s] / n_b) > tolerance
                for s in a.counts | b.counts
            ):
                return False
            stack += [
                (a.children[s], child)
                for s, child in b.children.items()
                if s in a.children
            ]
    return True


def _merge_states(merge_target: _State, subtree: _State) -> None:
    stack = [(merge_target, subtree)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                stack.append((target.children[symbol], child))
