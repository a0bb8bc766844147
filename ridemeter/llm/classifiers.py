"""Linear classifiers for a sample that fits in memory."""

from __future__ import annotations

import numpy as np


def fit_svm(features: np.ndarray, signed_labels: np.ndarray, cost: float) -> np.ndarray:
    """Fit linear SVM weights by minimising the L2-regularised squared hinge loss with Newton's method."""

    def objective(weights: np.ndarray) -> float:
        return weights @ weights + cost * np.sum(
            np.maximum(1 - signed_labels * (features @ weights), 0) ** 2
        )

    weights, ridge = np.zeros(features.shape[1]), np.eye(features.shape[1]) / cost
    while True:
        violates_margin = signed_labels * (features @ weights) < 1
        support = features[violates_margin]
        step = (
            np.linalg.solve(
                support.T @ support + ridge, support.T @ signed_labels[violates_margin]
            )
            - weights
        )
        next_weights = min(
            (weights + step / 2**halvings for halvings in range(6)), key=objective
        )
        if objective(next_weights) >= (1 - 1e-6) * objective(weights):
            return weights
        weights = next_weights


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit weighted logistic regression with a small L2 penalty. The first feature is the intercept term."""
    coefficients = np.zeros(features.shape[1])
    ridge = np.diag([0.01] + [0.2] * (features.shape[1] - 1))
    for _ in range(30):
        probabilities = logistic(features @ coefficients)
        hessian = (
            features.T
            * (sample_weights * probabilities * (1 - probabilities))
            @ features
            + ridge
        )
        gradient = (
            features.T @ (sample_weights * (labels - probabilities))
            - ridge @ coefficients
        )
        coefficients += np.linalg.solve(hessian, gradient)
    return coefficients
