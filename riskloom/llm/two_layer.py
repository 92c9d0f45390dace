"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

from riskloom.llm.adam import adam_optimize

_NUM_FOLDS = 4
_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
_TEMPERATURES = np.geomspace(0.25, 8, 61)


@dataclass(frozen=True)
class TwoLayerNetwork:
    """A ReLU hidden layer and a sigmoid output, whose logit is divided by ``temperature``."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.hidden, self.hidden_bias, self.output, self.output_bias]

    def logits(self, features: np.ndarray) -> np.ndarray:
        return (
            np.maximum(features @ self.hidden + self.hidden_bias, 0) @ self.output
            + self.output_bias
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, decay: float
    ) -> list[np.ndarray]:
        """Return the gradients of mean cross-entropy plus an L2 penalty scaled by ``decay / 2``, in ``weights`` order."""
        activations = np.maximum(features @ self.hidden + self.hidden_bias, 0)
        errors = (
            _sigmoid(activations @ self.output + self.output_bias) - labels
        ) / len(labels)
        hidden_errors = np.outer(errors, self.output) * (activations > 0)
        return [
            features.T @ hidden_errors + decay * self.hidden,
            hidden_errors.sum(axis=0),
            activations.T @ errors + decay * self.output,
            errors.sum(keepdims=True),
        ]


def fit_calibrated(
    features: np.ndarray, labels: np.ndarray, units: int, steps: int, seed: int
) -> TwoLayerNetwork:
    """Fit a network on all rows and calibrate its temperature on out-of-fold logits."""
    folds = np.arange(len(labels)) % _NUM_FOLDS
    oof_logits = np.zeros(len(labels))
    for fold in range(_NUM_FOLDS):
        network = _fit(
            features[folds != fold], labels[folds != fold], units, steps, seed
        )
        oof_logits[folds == fold] = network.logits(features[folds == fold])
    return replace(
        _fit(features, labels, units, steps, seed),
        temperature=fit_temperature(oof_logits, labels),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature minimising cross-entropy. Platt's soft targets stop separable data from driving it to 0."""
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


def _fit(
    features: np.ndarray, labels: np.ndarray, units: int, steps: int, seed: int
) -> TwoLayerNetwork:
    """Train a network with mini-batch Adam. With no training rows, it predicts 0.5 for every input."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    hidden = rng.normal(0, 0.5 / n_features**0.5, (n_features, units))
    network = TwoLayerNetwork(hidden, np.zeros(units), np.zeros(units), np.zeros(1))

    def compute_batch_gradients() -> list[np.ndarray]:
        batch_indices = rng.integers(0, len(labels), _BATCH_ROWS)
        return network.gradients(
            features[batch_indices], labels[batch_indices], decay=1 / len(labels)
        )

    adam_optimize(
        network.weights,
        compute_batch_gradients,
        steps if len(labels) else 0,
        _LEARNING_RATE,
    )
    return network


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
