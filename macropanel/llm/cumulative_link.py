"""Ordinal regression with a logistic link: P(grade > k) = sigmoid(weights . x - thresholds[k]).

All grades share the same weights and the thresholds are increasing, so P(grade > k) decreases
monotonically with k (McCullagh, "Regression Models for Ordinal Data", 1980).
"""

from __future__ import annotations

import numpy as np

MAX_STEPS = 60
TOLERANCE = 1e-4
MATMUL_CHUNK_ROWS = 2_048
# Smooth the L1 penalty within this distance of 0 to make it twice differentiable.
SMOOTHING = 0.3
# Examples with curvature below this lie far inside their grade and are omitted from the Hessian's weight block.
FLAT = 1e-6


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k), with one row per score and one column per threshold."""
    return _sigmoid(scores[:, None] - thresholds)


def fit(
    features: np.ndarray, levels: np.ndarray, l1: float, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood with an elastic-net penalty, using damped Newton steps.

    `features` has one row per example, and `levels` encodes their grades as consecutive integers from 0.
    """
    objective = _Objective(features, levels, l1, l2)
    num_features = features.shape[1]
    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    parameters = np.append(
        np.zeros(num_features), np.log(cumulative_probs / (1 - cumulative_probs))
    )
    loss = objective.loss(parameters)
    for _ in range(MAX_STEPS):
        gradient, hessian = objective.derivatives(parameters)
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < TOLERANCE * min(loss, 100):
            break
        while (new_loss := objective.loss(parameters - step)) > loss:
            step /= 2
        parameters, loss = parameters - step, new_loss
    return parameters[:num_features], parameters[num_features:]


class _Objective:
    """Penalized negative log-likelihood. The parameter vector holds the weights followed by the thresholds.

    The probability of a grade is sigmoid(upper) - sigmoid(lower), where `upper` and `lower` are its
    thresholds minus the score. For numerical stability, it is factored as
    sigmoid(upper) * sigmoid(-lower) * gap_factor, with gap_factor = 1 - exp(lower - upper).
    """

    def __init__(self, features: np.ndarray, levels: np.ndarray, l1: float, l2: float):
        self._matrix = features
        self._levels = levels
        self._l1 = l1
        self._l2 = l2
        one_hot = np.eye(levels.max() + 1)[levels]
        self._is_lower = one_hot[:, 1:]
        self._is_upper = one_hot[:, :-1]

    def loss(self, parameters: np.ndarray) -> float:
        """Return the loss, or infinity if the thresholds are out of order so the line search rejects the step."""
        weights, lower, upper = self._margins(parameters)
        if (lower >= upper).any():
            return np.inf
        nll = (
            np.logaddexp(0, lower)
            + np.logaddexp(0, -upper)
            - np.log(-np.expm1(lower - upper))
        )
        return nll.sum() + np.sum(
            self._l1 * np.hypot(weights, SMOOTHING) + self._l2 * weights**2 / 2
        )

    def derivatives(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient and Hessian. The Hessian approximates the L1 penalty with a tangent quadratic."""
        weights, lower, upper = self._margins(parameters)
        p_below = _sigmoid(lower)
        p_above = _sigmoid(-upper)
        gap_factor = -np.expm1(lower - upper)
        is_lower = self._is_lower
        is_upper = self._is_upper
        gap_jacobian = self._is_upper - self._is_lower
        ridge = self._l1 / np.hypot(weights, SMOOTHING) + self._l2
        weight_grad = self._by_feature(p_above - p_below) + ridge * weights
        threshold_grad = (
            p_below @ is_lower
            - p_above @ is_upper
            - (1 / gap_factor - 1) @ gap_jacobian
        )

        curvatures = (
            is_lower * (p_below * (1 - p_below))[:, None]
            + is_upper * (p_above * (1 - p_above))[:, None]
        )
        cross_hess = -self._by_feature(curvatures)
        threshold_hess = (
            np.diag(curvatures.sum(axis=0))
            + gap_jacobian.T * ((1 - gap_factor) / gap_factor**2) @ gap_jacobian
        )
        weight_hess = np.diag(ridge) + self._gram(curvatures.sum(axis=1))
        return np.append(weight_grad, threshold_grad), np.block(
            [[weight_hess, cross_hess], [cross_hess.T, threshold_hess]]
        )

    def _margins(
        self, parameters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weights, thresholds = np.split(parameters, [self._matrix.shape[1]])
        scores = self._matrix @ weights.astype(self._matrix.dtype)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        return (
            weights,
            cutpoints[self._levels] - scores,
            cutpoints[self._levels + 1] - scores,
        )

    def _by_feature(self, example_values: np.ndarray) -> np.ndarray:
        return self._matrix.T @ example_values.astype(self._matrix.dtype)

    def _gram(self, curvatures: np.ndarray) -> np.ndarray:
        active_rows = np.flatnonzero(curvatures > FLAT)
        gram = np.zeros(self._matrix.shape[1:] * 2)
        for rows in np.array_split(
            active_rows, len(active_rows) // MATMUL_CHUNK_ROWS + 1
        ):
            scaled = self._matrix[rows] * np.sqrt(curvatures[rows, None])
            gram += scaled.T @ scaled
        return gram


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
