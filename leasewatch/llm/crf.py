"""A linear-chain conditional random field over hashed features (Lafferty et al., 2001)."""

from typing import NamedTuple

import numpy as np

from leasewatch.llm.arrays import offsets, concat_ranges
from leasewatch.llm.viterbi import viterbi_decode_sparse, to_fixed_point

_BATCH_SEQUENCES = 48
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 0.01


class ChainModel(NamedTuple):
    """A CRF that scores a path by summing ``weights[feature, state]`` and ``transitions[from, to]``.

    Methods take ``features[template, token]`` for concatenated sequences delimited by ``bounds``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        scores = self.weights.take(features[0], axis=0)
        for feature_ids in features[1:]:
            scores += self.weights.take(feature_ids, axis=0)
        return scores

    def rounded(self) -> "ChainModel":
        """Return a copy with the fixed-point integer scores that ``decode`` requires."""
        return ChainModel(
            to_fixed_point(self.weights), to_fixed_point(self.transitions)
        )

    def decode(
        self, features: np.ndarray, columns: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the most likely states. ``columns`` maps each token to a column of ``features``.

        Decoding is fastest when most tokens are in state 0.
        """
        return viterbi_decode_sparse(
            0, columns, self.scores(features), self.transitions, bounds
        )

    def marginals(
        self, features: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token state marginals and expected transition counts by forward-backward."""
        scores = self.scores(features)
        exp_transitions = np.exp(self.transitions)
        emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        lengths = np.diff(bounds)
        step_indices = [
            bounds[:-1][lengths > step] + step for step in range(1, lengths.max())
        ]
        forward = _normalise_rows(emissions)
        backward = np.ones_like(emissions)
        for idx in step_indices:
            forward[idx] = _normalise_rows(
                forward[idx - 1] @ exp_transitions * emissions[idx]
            )
        expected_transitions = np.zeros_like(exp_transitions)
        for idx in reversed(step_indices):
            weighted_backward = emissions[idx] * backward[idx]
            prev_backward = weighted_backward @ exp_transitions.T
            normaliser = (forward[idx - 1] * prev_backward).sum(axis=1, keepdims=True)
            expected_transitions += (
                forward[idx - 1] / normaliser
            ).T @ weighted_backward
            backward[idx - 1] = _normalise_rows(prev_backward)
        return (
            _normalise_rows(forward * backward),
            expected_transitions * exp_transitions,
        )


def fit_crf(
    features: np.ndarray,
    states: np.ndarray,
    bounds: np.ndarray,
    allowed: np.ndarray,
    num_features: int,
    steps: int = 300,
) -> ChainModel:
    """Maximise the conditional likelihood of ``states`` with AdaGrad, on seeded mini-batches.

    Feature ids must be below ``num_features``. ``allowed[from, to]`` masks out invalid transitions.
    """
    model = ChainModel(
        np.zeros((num_features, len(allowed))), np.where(allowed, 0.0, -100.0)
    )
    weight_sq_grads, transition_sq_grads = (np.ones_like(params) for params in model)
    rng = np.random.default_rng(0)
    lengths = np.diff(bounds)
    nonempty = np.flatnonzero(lengths)
    for _ in range(steps if len(nonempty) else 0):
        batch = rng.choice(nonempty, _BATCH_SEQUENCES)
        tokens = concat_ranges(bounds[batch], lengths[batch])
        errors, transition_grad = model.marginals(
            features[:, tokens], offsets(lengths[batch])
        )
        errors[np.arange(len(tokens)), states[tokens]] -= 1
        next_tokens = concat_ranges(bounds[batch] + 1, lengths[batch] - 1)
        np.subtract.at(
            transition_grad, (states[next_tokens - 1], states[next_tokens]), 1
        )

        feature_ids, inverse = np.unique(
            features[:, tokens].ravel(), return_inverse=True
        )
        error_sums = [
            np.bincount(inverse, np.tile(error, len(features))) for error in errors.T
        ]
        weight_grad = (
            np.column_stack(error_sums) + _WEIGHT_DECAY * model.weights[feature_ids]
        )
        weight_sq_grads[feature_ids] += weight_grad**2
        model.weights[feature_ids] -= (
            _LEARNING_RATE * weight_grad / np.sqrt(weight_sq_grads[feature_ids])
        )
        transition_sq_grads += transition_grad**2
        model.transitions[:] -= (
            _LEARNING_RATE * allowed * transition_grad / np.sqrt(transition_sq_grads)
        )
    return model


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
