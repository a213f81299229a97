"""Newton solvers for small linear models fitted on samples and pattern counts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Maps model outputs to the per-row loss and its first and second derivatives.
LossFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-7


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression on soft targets in [0, 1], with an L2 penalty towards ``prior``."""

    def log_loss(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        probs = sigmoid(logits)
        return (
            np.logaddexp(0, logits) - targets * logits,
            probs - targets,
            probs * (1 - probs),
        )

    return _minimise(features, weights, prior, log_loss)


def fit_svm(
    features: np.ndarray, signed_labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss, solved in the primal (Chapelle, 2007)."""

    def squared_hinge_loss(
        outputs: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        slack = np.maximum(1 - signed_labels * outputs, 0)
        return slack**2, -2 * signed_labels * slack, 2.0 * (slack > 0)

    return _minimise(features, costs, np.zeros(features.shape[1]), squared_hinge_loss)


def _minimise(
    features: np.ndarray, weights: np.ndarray, prior: np.ndarray, loss_fn: LossFunction
) -> np.ndarray:
    def objective(coefs: np.ndarray) -> float:
        return weights @ loss_fn(features @ coefs)[0] + np.sum((coefs - prior) ** 2) / 2

    coefs = prior.astype(np.float64)
    for _ in range(_MAX_ITERATIONS):
        _, loss_grad, curvature = loss_fn(features @ coefs)
        gradient = features.T @ (weights * loss_grad) + coefs - prior
        active_rows = np.flatnonzero(curvature)
        scaled = features[active_rows] * np.sqrt(weights * curvature)[active_rows, None]
        step = np.linalg.solve(scaled.T @ scaled + np.eye(len(coefs)), gradient)
        current_objective = objective(coefs)
        if gradient @ step <= _TOLERANCE * (1 + current_objective):
            break
        while objective(coefs - step) > current_objective:
            step /= 2
        coefs = coefs - step
    return coefs
