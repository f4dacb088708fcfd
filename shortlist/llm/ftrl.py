"""Multinomial logistic regression on sparse rows, trained by follow-the-regularised-leader (FTRL).

Implements FTRL-Proximal from McMahan et al., "Ad Click Prediction" (KDD 2013). Its L1 penalty
leaves most weights at exactly zero.
"""

from dataclasses import dataclass

import numpy as np

_TEMPERATURES = np.geomspace(0.02, 50, 401)


@dataclass(frozen=True)
class Ftrl:
    """FTRL hyperparameters. The optimizer state is one array of shape (features, 2, classes).

    For every weight the state holds the sum of its adjusted gradients and the sum of its squared
    gradients. Both are sums, so states trained on different rows can be averaged.
    """

    rate: float = 2.0
    damping: float = 0.1
    l1: float = 0.02
    l2: float = 0.001

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative loss plus the elastic-net penalty."""
        grad_sum, sq_grad_sum = state[:, 0], state[:, 1]
        soft_thresholded = grad_sum - grad_sum.clip(-self.l1, self.l1)
        return -soft_thresholded / (
            (self.damping + np.sqrt(sq_grad_sum)) / self.rate + self.l2
        )

    def learn(
        self, state: np.ndarray, feature_idx: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` with one example, given as distinct feature indices and their values."""
        active_state = state[feature_idx]
        weights = self.weights(active_state)
        residual = softmax(values @ weights)
        residual[label] -= 1
        gradient = np.outer(values, residual)
        sq_grad_sum = active_state[:, 1] + gradient**2
        sigma = (np.sqrt(sq_grad_sum) - np.sqrt(active_state[:, 1])) / self.rate
        active_state[:, 0] += gradient - sigma * weights
        active_state[:, 1] = sq_grad_sum
        state[feature_idx] = active_state


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature with the lowest log loss on held-out examples.

    Label smoothing with the weight of one example prevents overconfidence on a small, perfectly
    classified sample. Returns 1.0 (no scaling) if there are no examples.
    """
    if not len(labels):
        return 1.0
    num_classes = logits.shape[1]
    smoothing = 1 / (len(labels) + 1)
    targets = (1 - smoothing) * np.eye(num_classes)[labels] + smoothing / num_classes

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.logaddexp.reduce(scaled, axis=1).sum() - (targets * scaled).sum()

    return float(min(_TEMPERATURES, key=loss))
