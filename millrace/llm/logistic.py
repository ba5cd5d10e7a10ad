"""L2-regularized logistic regression on the sparse binary features of a bounded sample."""

from collections.abc import Callable

import numpy as np

_NEWTON_STEPS = 30
_CONJUGATE_GRADIENT_STEPS = 40
_TOLERANCE = 1e-4


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_logistic(
    rows: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    ridge: float,
) -> tuple[np.ndarray, float]:
    """Fit the model with Newton-CG and return the ``num_features`` weights and the bias.

    The feature matrix is in coordinate (COO) format: example ``rows[k]`` has feature
    ``features[k]``. ``labels`` contains 0 or 1 for each example.
    """

    def matvec(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, weights[features], len(labels)) + weights[-1]

    def rmatvec(errors: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(features, errors[rows], num_features), errors.sum()
        )

    def loss(weights: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * labels) * matvec(weights)).sum()
        return log_loss + 0.5 * ridge * weights @ weights

    def newton_step(weights: np.ndarray) -> np.ndarray:
        probabilities = sigmoid(matvec(weights))
        curvature = probabilities * (1 - probabilities)
        gradient = rmatvec(probabilities - labels) + ridge * weights
        return _solve_conjugate_gradient(
            lambda v: rmatvec(curvature * matvec(v)) + ridge * v, gradient
        )

    weights = np.zeros(num_features + 1)
    for _ in range(_NEWTON_STEPS):
        step = newton_step(weights)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights[:-1], float(weights[-1])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], target: np.ndarray
) -> np.ndarray:
    solution = np.zeros_like(target)
    residual = target
    direction = target
    for _ in range(_CONJUGATE_GRADIENT_STEPS):
        squared_norm = residual @ residual
        if squared_norm <= _TOLERANCE * (target @ target):
            break
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / squared_norm * direction
    return solution
