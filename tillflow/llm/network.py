"""A two-layer NumPy classifier calibrated with temperature scaling."""

from dataclasses import dataclass

import numpy as np

from tillflow.llm.training import SATURATED_LOGIT, log_loss, sigmoid, smooth_labels

_TRAINING_STEPS = 3000
_BATCH_SIZE = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-3
# Gaussian noise on the standardised inputs widens the margin on small training sets.
_INPUT_NOISE = 0.3
_CALIBRATE_EVERY = 5
_TEMPERATURES = np.geomspace(0.25, 16, 121)


@dataclass
class Network:
    """Binary classifier with standardised inputs, one hidden ReLU layer and one output logit."""

    center: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, inputs: np.ndarray, labels: np.ndarray, hidden: int, seed: int = 0
    ) -> "Network":
        """Train the weights on 80% of the examples and calibrate the temperature on the rest.

        Training is skipped unless both classes are present. The model then always predicts the
        only class seen, or 1 if there are no examples.
        """
        num_features = inputs.shape[1]
        num_positives = int(labels.sum())
        rng = np.random.default_rng(seed)
        hidden_weights = rng.normal(0, num_features**-0.5, (num_features, hidden))
        weights = [hidden_weights, np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
        if num_positives in (0, len(labels)):
            weights[-1] += (
                SATURATED_LOGIT if num_positives == len(labels) else -SATURATED_LOGIT
            )
            return cls(np.zeros(num_features), np.ones(num_features), weights)

        network = cls(inputs.mean(axis=0), inputs.std(axis=0) + 1e-3, weights)
        sorted_idx = np.argsort(labels, kind="stable")
        holdout_idx = sorted_idx[_CALIBRATE_EVERY - 1 :: _CALIBRATE_EVERY]
        train_idx = np.setdiff1d(sorted_idx, holdout_idx)
        network._descend(inputs[train_idx], labels[train_idx], rng)
        if len(holdout_idx):
            logits = network.logits(inputs[holdout_idx])
            targets = smooth_labels(labels)[holdout_idx]
            network.temperature = min(
                _TEMPERATURES, key=lambda t: log_loss(logits / t, targets)
            )
        return network

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of label 1 for each row."""
        return self._forward((inputs - self.center) / self.scale)[1]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return sigmoid(self.logits(inputs) / self.temperature)

    def _forward(self, scaled_inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        activations = np.maximum(scaled_inputs @ hidden_weights + hidden_bias, 0)
        return activations, activations @ output_weights + output_bias

    def _gradients(
        self, scaled_inputs: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        hidden_weights, _, output_weights, _ = self.weights
        activations, logits = self._forward(scaled_inputs)
        output_error = (sigmoid(logits) - labels) / len(labels)
        hidden_error = np.outer(output_error, output_weights) * (activations > 0)
        return [
            scaled_inputs.T @ hidden_error + _WEIGHT_DECAY * hidden_weights,
            hidden_error.sum(axis=0),
            activations.T @ output_error + _WEIGHT_DECAY * output_weights,
            output_error.sum(keepdims=True),
        ]

    def _descend(
        self, inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train with Adam on random mini-batches, decaying the learning rate linearly to zero."""
        scaled_inputs = (inputs - self.center) / self.scale
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for step in range(1, _TRAINING_STEPS + 1):
            batch_idx = rng.integers(0, len(labels), _BATCH_SIZE)
            noisy_inputs = scaled_inputs[batch_idx] + rng.normal(
                0, _INPUT_NOISE, scaled_inputs[batch_idx].shape
            )
            gradients = self._gradients(noisy_inputs, labels[batch_idx])
            lr = (
                _LEARNING_RATE
                * (1 - step / _TRAINING_STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weight, grad, (mean, mean_sq) in zip(
                self.weights, gradients, moments, strict=True
            ):
                mean += 0.1 * (grad - mean)
                mean_sq += 0.001 * (grad**2 - mean_sq)
                weight -= lr * mean / (np.sqrt(mean_sq) + 1e-8)
