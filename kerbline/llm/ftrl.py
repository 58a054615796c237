"""Multinomial logistic regression trained with FTRL-Proximal (McMahan et al., KDD 2013)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Example:
    """A sparse training example with unique feature indices, their values and a class index."""

    features: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with elastic-net regularization.

    Each weight has its own learning rate, ``alpha / (beta + gradient norm)``.
    """

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.02
    epochs: int = 3

    def fit(
        self, examples: Sequence[Example], features: int, classes: int
    ) -> np.ndarray:
        """Fit a ``(features, classes)`` weight matrix; ``l1`` keeps most entries exactly zero."""
        # One row per feature: the per-class adjusted gradient sums, then the gradient norms.
        state = np.zeros((features, 2 * classes), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                example = examples[index]
                active_state = state.take(example.features, axis=0).T.copy()
                grad_sums = active_state[:classes]
                grad_norms = active_state[classes:]
                weights = self._weights(grad_sums, grad_norms)
                errors = softmax(weights @ example.values)
                errors[example.label] -= 1
                gradient = errors[:, None] * example.values
                norm_delta = (
                    np.sqrt(grad_norms * grad_norms + gradient * gradient) - grad_norms
                )
                grad_sums += gradient - norm_delta / self.alpha * weights
                grad_norms += norm_delta
                state[example.features] = active_state.T
        return self._weights(state[:, :classes], state[:, classes:])

    def _weights(self, grad_sums: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(grad_sums, -self.l1, self.l1) - grad_sums
        return soft_thresholded / ((self.beta + grad_norms) / self.alpha + self.l2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on holdout logits, or 1 if there are none.

    As in Platt scaling, the targets are smoothed to allow for one unseen error. Otherwise a
    perfectly classified sample would drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    classes = logits.shape[1]
    smoothing = 1 / (len(labels) + 1)
    targets = np.eye(classes)[labels] * (1 - smoothing) + smoothing / classes
    shifted = logits - logits.max(axis=1, keepdims=True)

    def log_loss(temperature: float) -> float:
        scaled = shifted / temperature
        return np.log(np.exp(scaled).sum(axis=1)).sum() - (targets * scaled).sum()

    return float(min(np.geomspace(0.05, 20, 121), key=log_loss))
