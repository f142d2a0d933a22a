"""Sparse multinomial logistic regression with FTRL-Proximal (McMahan et al., KDD 2013) and temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# The temperature is found by bisection over [1 / MAX_TEMPERATURE, MAX_TEMPERATURE].
MAX_TEMPERATURE = 100.0
BISECTION_STEPS = 40


class SparseRows(NamedTuple):
    """A sparse matrix with ``count`` rows in coordinate (COO) format, sorted by row."""

    count: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per feature."""
        return np.stack(
            [
                np.bincount(self.rows, self.values * col[self.features], self.count)
                for col in weights.T
            ],
            1,
        )


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with per-coordinate learning rates and elastic-net penalties.

    The state has shape ``[2, features, classes]`` and holds each weight's adjusted gradient sum (``z`` in the paper)
    and sum of squared gradients. A weight is exactly zero unless ``|z|`` exceeds ``l1``.
    """

    rate: float = 1.0
    smoothing: float = 0.05
    l1: float = 0.005
    l2: float = 0.001

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss."""
        z, grad_sq_sum = state
        denominator = (self.smoothing + np.sqrt(grad_sq_sum)) / self.rate + self.l2
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / denominator

    def learn(self, state: np.ndarray, batch: SparseRows, labels: np.ndarray) -> None:
        """Update ``state`` in place from a mini-batch, touching only the features present in the batch."""
        active_features, columns = np.unique(batch.features, return_inverse=True)
        inputs = np.zeros((batch.count, len(active_features)))
        inputs[batch.rows, columns] = batch.values
        weights = self.weights(state[:, active_features])
        grad_sq_sum = state[1, active_features]

        errors = softmax(inputs @ weights)
        errors[np.arange(batch.count), labels] -= 1
        gradient = inputs.T @ errors
        sigma = (np.sqrt(grad_sq_sum + gradient**2) - np.sqrt(grad_sq_sum)) / self.rate
        state[0, active_features] += gradient - sigma * weights
        state[1, active_features] += gradient**2


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises log loss, or 1 for empty input.

    Targets are smoothed as in Platt scaling, which keeps the temperature above zero when all predictions are correct.
    """
    if not len(labels):
        return 1.0
    smoothing = 2 / (len(labels) + 2)
    target = (1 - smoothing) * logits[
        np.arange(len(labels)), labels
    ].sum() + smoothing * logits.mean(axis=1).sum()
    low, high = 1 / MAX_TEMPERATURE, MAX_TEMPERATURE
    for _ in range(BISECTION_STEPS):
        mid = (low * high) ** 0.5
        is_overconfident = (softmax(logits / mid) * logits).sum() > target
        low, high = (mid, high) if is_overconfident else (low, mid)
    return (low * high) ** 0.5
