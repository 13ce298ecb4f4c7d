"""Exact batched Viterbi decoding for sequences of widely varying lengths."""

from collections.abc import Callable

import numpy as np

from leasewatch.llm.arrays import offsets

# Scores are quantised to fixed point at this scale so that equal paths tie exactly.
_FIXED_POINT_SCALE = 256
_FRONT_SPACING = 16
_LARGE_SCORE = 1 << 28


def to_fixed_point(scores: np.ndarray) -> np.ndarray:
    """Convert scores to the fixed-point integers that ``viterbi_decode`` expects."""
    return np.rint(np.clip(scores, -1e5, 1e5) * _FIXED_POINT_SCALE).astype(np.int32)


def viterbi_decode(
    scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return each step's state on its sequence's highest-scoring path; ties go to lower states.

    ``scores[step, state]`` holds the concatenated sequences, delimited by ``bounds``, and
    ``transitions[a, b]`` is the score added for moving from state ``a`` to ``b``.
    """
    is_boundary = np.zeros(len(scores) + 1, bool)
    is_boundary[bounds] = True
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    # Initialise both arrays with sentinel values so that every step is computed at least once.
    relative_scores = np.ones_like(scores)
    states = np.full(len(scores) + 1, -1)

    def step_forward(steps: np.ndarray) -> np.ndarray:
        prev_scores = np.ascontiguousarray(relative_scores.take(steps - 1, axis=0).T)
        path_scores = prev_scores[0] + transitions[0, :, None]
        for source_scores, transition_scores in zip(prev_scores[1:], transitions[1:]):
            np.maximum(
                path_scores, source_scores + transition_scores[:, None], out=path_scores
            )
        path_scores *= ~is_first[steps]
        path_scores += scores.take(steps, axis=0).T
        return (path_scores - path_scores.max(axis=0)).T

    def trace_back(steps: np.ndarray) -> np.ndarray:
        transition_scores = transitions.T[states[steps + 1]] * ~is_last[steps, None]
        return (relative_scores.take(steps, axis=0) + transition_scores).argmax(axis=1)

    _solve_recurrence(relative_scores, step_forward, 1, is_last)
    _solve_recurrence(states, trace_back, -1, is_first)
    return states[:-1]


def viterbi_decode_sparse(
    default_states: np.ndarray | int,
    symbols: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
    bounds: np.ndarray,
) -> np.ndarray:
    """Run ``viterbi_decode`` on ``scores[symbols]``, faster when most steps are in a default state.

    An optimal path leaves the default state only over a span where doing so does not lower its
    score. Each step's gain has an upper bound, so a step outside every span whose bounds have a
    non-negative sum is pruned, and only the remaining steps are decoded.
    """
    states = np.repeat(
        np.broadcast_to(default_states, len(bounds) - 1), np.diff(bounds)
    )
    self_transitions = transitions.diagonal()
    emissions = np.ascontiguousarray(scores.T)
    gains = np.empty_like(emissions)
    for state in np.unique(default_states):
        upper_bounds = (
            emissions
            + np.maximum(transitions.max(axis=0) - self_transitions[state], 0)[:, None]
        )
        best_alternative = np.delete(upper_bounds, state, axis=0).max(
            axis=0, initial=-_LARGE_SCORE
        )
        gains[state] = best_alternative - emissions[state]
    cum_gains = offsets(gains[states, symbols])
    max_span_gain = np.maximum.accumulate(cum_gains[:0:-1])[
        ::-1
    ] - np.minimum.accumulate(cum_gains[:-1])
    is_candidate = max_span_gain + (transitions - self_transitions).max() >= 0

    # Include the pruned steps adjacent to candidates, pinned to their default state.
    steps = np.flatnonzero(
        is_candidate | np.roll(is_candidate, 1) | np.roll(is_candidate, -1)
    )
    step_scores = scores.take(symbols[steps], axis=0)
    pinned = np.flatnonzero(~is_candidate[steps])
    step_scores[pinned, states[steps[pinned]]] += _LARGE_SCORE
    states[steps] = viterbi_decode(
        step_scores, transitions, np.searchsorted(steps, bounds)
    )
    return states


def _solve_recurrence(
    values: np.ndarray, step_fn: Callable, direction: int, is_final: np.ndarray
) -> None:
    """Solve a first-order recurrence in place, iterating from many starting points in parallel.

    Wavefronts start throughout the sequences, most from an incorrect neighbouring value. Each
    advances until it computes a value that is already stored. At convergence every step is
    consistent with its neighbour, which matches the sequential solution. Paths quickly become
    independent of their starting values, so wavefronts overlap by only a few steps.
    """
    is_start = np.roll(is_final, direction)
    is_start[::_FRONT_SPACING] = True
    steps = np.flatnonzero(is_start)
    while len(steps):
        new_values = step_fn(steps)
        changed = (
            (new_values != values.take(steps, axis=0))
            .reshape(len(steps), -1)
            .any(axis=1)
        )
        values[steps] = new_values
        steps = steps[changed & ~is_final[steps]] + direction
