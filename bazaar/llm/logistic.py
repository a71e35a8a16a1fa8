"""Logistic regression on a few dense features, for calibrating scores on a bounded sample."""

from __future__ import annotations

import numpy as np


def logistic(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Probabilities; the first coefficient is the intercept."""
    return 1 / (1 + np.exp(-np.clip(coefficients[0] + features @ coefficients[1:], -40, 40)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, prior: np.ndarray, strength: float = 0.3, steps: int = 60) -> np.ndarray:
    """Newton's method with a Gaussian prior around ``prior``, which decides what the labels say nothing about."""
    x = np.column_stack([np.ones(len(labels)), features])
    w = prior.astype(float).copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + strength * np.eye(len(w)),
                               x.T @ (p - labels) + strength * (w - prior))
        w -= step * min(1.0, 2 / max(1e-12, np.abs(step).max()))
        if np.abs(step).max() < 1e-8:
            break
    return w
