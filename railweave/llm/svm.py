"""Linear SVM training, and Platt scaling to calibrate its margins into probabilities."""

from collections.abc import Callable

import numpy as np

_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-9

# Maps model outputs to the per-example loss and its first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def fit_svm(
    features: np.ndarray, positive: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to minimise ``|w|^2 / 2 + sum(cost * hinge^2)`` (Chapelle, Neural Computation 2007)."""
    signs = np.where(positive, 1.0, -1.0)

    def squared_hinge(outputs: np.ndarray):
        slack = np.maximum(0, 1 - signs * outputs)
        return costs * slack**2, -2 * costs * signs * slack, 2 * costs * (slack > 0)

    return _minimize(features, squared_hinge, ridge=1.0)


def fit_sigmoid(
    margins: np.ndarray, positive: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Smoothed targets keep both finite on separable data."""
    n_positive = weights[positive].sum()
    n_negative = weights[~positive].sum()
    targets = np.where(
        positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def log_loss(outputs: np.ndarray):
        probs = (1 + np.tanh(outputs / 2)) / 2
        losses = np.logaddexp(0, outputs) - targets * outputs
        return (
            weights * losses,
            weights * (probs - targets),
            weights * probs * (1 - probs),
        )

    (slope,), intercept = _minimize(margins[:, None], log_loss, ridge=1e-6)
    return float(slope), intercept


def _minimize(
    features: np.ndarray, loss: Loss, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit a linear model using Newton's method with a backtracking line search."""
    inputs = np.column_stack([features, np.ones(len(features))])
    penalties = np.append(np.full(features.shape[1], ridge), _TOLERANCE)

    def objective(params: np.ndarray) -> float:
        return loss(inputs @ params)[0].sum() + penalties @ params**2 / 2

    params = np.zeros(inputs.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        _, first_derivs, second_derivs = loss(inputs @ params)
        weighted_inputs = (
            inputs[second_derivs > 0]
            * np.sqrt(second_derivs[second_derivs > 0])[:, None]
        )
        gradient = inputs.T @ first_derivs + penalties * params
        step = np.linalg.solve(
            weighted_inputs.T @ weighted_inputs + np.diag(penalties), gradient
        )
        if gradient @ step <= _TOLERANCE:
            break
        current_objective = objective(params)
        while objective(params - step) > current_objective:
            step /= 2
        params = params - step
    return params[:-1], float(params[-1])
