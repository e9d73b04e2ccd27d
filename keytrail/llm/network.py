"""A two-layer neural network for binary classification, with temperature scaling (Guo et al., ICML 2017)."""

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_STEPS = 1500
_BATCH_ROWS = 128
_LEARNING_RATE = 0.003
_WEIGHT_DECAY = 0.01
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.999

# Every Nth row is held out from training and used to fit the temperature.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(1 / 4, 16, 121)


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with standardized inputs, one ReLU hidden layer and a temperature-scaled logit."""

    centre: np.ndarray
    spread: np.ndarray
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "Network":
        """Train on pre-shuffled rows with labels in [0, 1]. With no rows, the model always predicts 0.5."""
        rng = np.random.default_rng(0)
        n_features = features.shape[1]
        hidden_weights = rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS))
        weights = (
            hidden_weights,
            np.zeros(_HIDDEN_UNITS),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(1),
        )
        if not len(labels):
            return cls(np.zeros(n_features), np.ones(n_features), weights)

        network = cls(
            features.mean(axis=0), np.maximum(features.std(axis=0), 1e-3), weights
        )
        is_held_out = (
            np.arange(len(labels)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
        )
        network._descend(features[~is_held_out], labels[~is_held_out], rng)
        return replace(
            network,
            temperature=_fit_temperature(
                network.logits(features[is_held_out]), labels[is_held_out]
            ),
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logits."""
        return self._forward(features)[-1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        return _sigmoid(self.logits(features) / self.temperature)

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        inputs = (features - self.centre) / self.spread
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def _gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        hidden_weights, _, output_weights, _ = self.weights
        inputs, hidden, logits = self._forward(features)
        logit_grad = (_sigmoid(logits) - labels) / len(labels)
        hidden_grad = np.outer(logit_grad, output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_grad + _WEIGHT_DECAY * hidden_weights,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad + _WEIGHT_DECAY * output_weights,
            logit_grad.sum(keepdims=True),
        ]

    def _descend(
        self, features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimize cross-entropy with Adam, decaying the learning rate linearly to zero."""
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in self.weights] for _ in range(2)
        )
        for step in range(1, _STEPS + 1):
            batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
            gradients = self._gradients(features[batch_indices], labels[batch_indices])
            step_size = (
                _LEARNING_RATE
                * (1 - step / _STEPS)
                * np.sqrt(1 - _SCALE_MOMENTUM**step)
                / (1 - _MOMENTUM**step)
            )
            for weight, m, v, gradient in zip(
                self.weights, first_moments, second_moments, gradients, strict=True
            ):
                m += (1 - _MOMENTUM) * (gradient - m)
                v += (1 - _SCALE_MOMENTUM) * (gradient**2 - v)
                weight -= step_size * m / (np.sqrt(v) + 1e-8)


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the maximum-likelihood temperature, lightly regularized toward 1 to stabilize small samples."""
    scaled_logits = logits / _TEMPERATURES[:, None]
    losses = (np.logaddexp(0, scaled_logits) - labels * scaled_logits).sum(
        axis=1
    ) + np.log(_TEMPERATURES) ** 2
    return float(_TEMPERATURES[losses.argmin()])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
