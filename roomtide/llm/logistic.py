"""Logistic regression on a bounded sample of sparse rows."""

from dataclasses import dataclass

import numpy as np

# The fit has converged when no weight changes by more than this in one step.
TOLERANCE = 1e-3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def column_sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        return np.bincount(
            self.columns, self.values**power * row_weights[self.rows], self.width
        )

    def with_column(self, values: np.ndarray) -> "SparseRows":
        return SparseRows(
            np.concatenate([self.rows, np.arange(self.height)]),
            np.concatenate([self.columns, np.full(self.height, self.width)]),
            np.concatenate([self.values, values]),
            self.height,
            self.width + 1,
        )


def fit_logistic(
    inputs: SparseRows,
    labels: np.ndarray,
    penalties: np.ndarray,
    lower_bounds: np.ndarray,
) -> np.ndarray:
    """Fit weights that minimize log loss plus ridge ``penalties``, subject to ``lower_bounds``.

    Rows with a NaN label are ignored. Uses a projected Newton method (Bertsekas, 1982) with
    conjugate gradient steps and a backtracking line search that halves the step.
    """
    has_label, labels = ~np.isnan(labels), np.nan_to_num(labels)

    def loss(weights: np.ndarray) -> float:
        margins = inputs.times(weights)
        return (
            has_label @ (np.logaddexp(0, margins) - labels * margins)
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(inputs.width)
    while True:
        probs = sigmoid(inputs.times(weights))
        grad = inputs.column_sums(has_label * (probs - labels)) + penalties * weights
        is_free = (weights > lower_bounds + TOLERANCE) | (grad < 0)
        step = _solve_newton_step(
            inputs, has_label * probs * (1 - probs), penalties, grad, is_free
        )
        current_loss = loss(weights)
        while (
            loss(new_weights := np.maximum(weights + step, lower_bounds)) > current_loss
        ):
            step /= 2
        if np.abs(new_weights - weights).max() < TOLERANCE:
            return new_weights
        weights = new_weights


def _solve_newton_step(
    inputs: SparseRows,
    variances: np.ndarray,
    penalties: np.ndarray,
    grad: np.ndarray,
    is_free,
) -> np.ndarray:
    """Solve for the free weights' step by preconditioned conjugate gradient, to a 1% residual."""
    preconditioner = is_free / (inputs.column_sums(variances, power=2) + penalties)
    step, residual = np.zeros(inputs.width), -grad
    direction = preconditioner * residual
    norm_sq = initial_norm_sq = residual @ direction
    while norm_sq > 1e-4 * initial_norm_sq:
        hess_prod = (
            inputs.column_sums(variances * inputs.times(direction))
            + penalties * direction
        )
        step_size = norm_sq / (direction @ hess_prod)
        step = step + step_size * direction
        residual = residual - step_size * hess_prod
        norm_sq, prev_norm_sq = residual @ (preconditioner * residual), norm_sq
        direction = preconditioner * residual + norm_sq / prev_norm_sq * direction
    return step
