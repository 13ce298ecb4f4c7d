"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from typing import NamedTuple

import numpy as np

_STEPS = 1500
_BATCH_ROWS = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_CALIBRATION_STRIDE = 5


class Network(NamedTuple):
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def hidden(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(features @ self.hidden_weights + self.hidden_bias, 0)

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self.hidden(features) @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray, hidden_units: int) -> Network:
    """Fit the weights on 80% of each class and calibrate the temperature on the remaining 20%.

    With no training rows, the network always predicts 0.5.
    """
    is_holdout = np.zeros(len(labels), bool)
    for label in (0, 1):
        is_holdout[
            np.flatnonzero(labels == label)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    network = _train_with_adam(features[~is_holdout], labels[~is_holdout], hidden_units)
    temperature = fit_temperature(
        network.logits(features[is_holdout]), labels[is_holdout]
    )
    return network._replace(temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if either class is missing.

    Targets are smoothed with one pseudo-error per class, as in Platt scaling. Otherwise, perfectly
    classified data would drive the temperature to zero.
    """
    num_positive = np.count_nonzero(labels == 1)
    num_negative = np.count_nonzero(labels == 0)
    if not num_positive or not num_negative:
        return 1.0
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    candidates = np.geomspace(0.1, 10, 201)
    losses = [
        np.sum(np.logaddexp(0, logits / t) - targets * logits / t) for t in candidates
    ]
    return float(candidates[np.argmin(losses)])


def _train_with_adam(
    features: np.ndarray, labels: np.ndarray, hidden_units: int
) -> Network:
    """Minimise the log loss with Adam, on seeded mini-batches."""
    rng = np.random.default_rng(0)
    num_features = features.shape[1]
    hidden_weights = rng.normal(0, num_features**-0.5, (num_features, hidden_units))
    network = Network(
        hidden_weights, np.zeros(hidden_units), np.zeros(hidden_units), np.zeros(1)
    )
    moments = [np.zeros((2, *param.shape)) for param in network[:4]]
    for step in range(1, _STEPS + 1 if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        gradients = _gradients(network, features[batch_indices], labels[batch_indices])
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _gradients(
    network: Network, features: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    hidden = network.hidden(features)
    error = (
        _sigmoid(hidden @ network.output_weights + network.output_bias) - labels
    ) / len(labels)
    hidden_error = np.outer(error, network.output_weights) * (hidden > 0)
    return [
        features.T @ hidden_error + _WEIGHT_DECAY * network.hidden_weights,
        hidden_error.sum(axis=0),
        hidden.T @ error + _WEIGHT_DECAY * network.output_weights,
        error.sum(keepdims=True),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
