"""Logistic regression for the classifiers, fitted on a bounded in-memory sample or from aggregated loss terms."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 40
_GRADIENT_STEPS = 50
# Keeps the bias finite when all labels are the same.
_BIAS_PENALTY = 0.01


class LinearModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray | SparseMatrix) -> np.ndarray:
        return features @ self.weights + self.bias


class SparseMatrix(NamedTuple):
    """Sparse matrix in coordinate (COO) format, with the matrix-vector product and transpose needed for fitting."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transpose(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray | SparseMatrix, labels: np.ndarray, penalty: float
) -> LinearModel:
    """Minimize the total log loss plus ``penalty`` / 2 times the squared weights, using the truncated Newton method.

    Empty input yields zero weights and bias.
    """
    penalties = np.append(np.full(features.shape[1], penalty), _BIAS_PENALTY)

    def forward(params: np.ndarray) -> np.ndarray:
        return features @ params[:-1] + params[-1]

    def backward(row_gradients: np.ndarray) -> np.ndarray:
        return np.append(features.transpose() @ row_gradients, row_gradients.sum())

    def compute_loss(params: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * forward(params)).sum()
            + penalties @ params**2 / 2
        )

    params = np.zeros(len(penalties))
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(forward(params))
        gradient, curvature = backward(probs - labels) + penalties * params, probs * (
            1 - probs
        )
        step = _solve_conjugate_gradient(
            lambda vector: backward(curvature * forward(vector)) + penalties * vector,
            gradient,
        )
        if gradient @ step < 1e-4:
            break
        current_loss = compute_loss(params)
        while compute_loss(params - step) > current_loss:
            step /= 2
        params -= step
    return _to_linear_model(params)


def compute_loss_terms(
    features: np.ndarray, labels: np.ndarray, model: LinearModel
) -> np.ndarray:
    """Concatenate the total log loss, its gradient and its Hessian's upper triangle. Additive across batches."""
    log_odds = model.log_odds(features)
    design_matrix = np.column_stack([features, np.ones(len(labels))])
    probs = sigmoid(log_odds)
    loss = np.logaddexp(0, (1 - 2 * labels) * log_odds).sum()
    gradient = (probs - labels) @ design_matrix
    design_matrix *= np.sqrt(probs * (1 - probs))[:, None]
    return np.concatenate(
        [
            [loss],
            gradient,
            (design_matrix.T @ design_matrix)[np.triu_indices(len(gradient))],
        ]
    )


def fit_from_loss_terms(
    loss_terms_fn: Callable[[dict[Hashable, LinearModel]], dict[Hashable, np.ndarray]],
    initial_models: dict[Hashable, LinearModel],
    penalty: float,
) -> dict[Hashable, LinearModel]:
    """Minimize the ``fit_logistic`` objective for several models at once, without holding their rows in memory.

    ``loss_terms_fn`` is called once per Newton step and returns the ``compute_loss_terms`` result for each model
    that has not yet converged.
    """
    candidates, losses, best_params, gradients, steps = (
        initial_models,
        dict.fromkeys(initial_models, np.inf),
        {},
        {},
        {},
    )
    while candidates:
        for key, terms in loss_terms_fn(candidates).items():
            params = np.append(*candidates[key])
            penalties = np.append(np.full(len(params) - 1, penalty), _BIAS_PENALTY)
            loss = terms[0] + penalties @ params**2 / 2
            if loss < losses[key]:
                hessian_upper = np.diag(penalties)
                hessian_upper[np.triu_indices(len(params))] += terms[1 + len(params) :]
                losses[key], best_params[key], gradients[key] = (
                    loss,
                    params,
                    terms[1 : 1 + len(params)] + penalties * params,
                )
                steps[key] = np.linalg.solve(
                    hessian_upper + np.triu(hessian_upper, 1).T, gradients[key]
                )
            else:
                steps[key] /= 2
        candidates = {
            key: _to_linear_model(best_params[key] - steps[key])
            for key in candidates
            if gradients[key] @ steps[key] >= 1e-4
        }
    return {key: _to_linear_model(params) for key, params in best_params.items()}


def _to_linear_model(params: np.ndarray) -> LinearModel:
    return LinearModel(params[:-1], float(params[-1]))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by conjugate gradients, stopping at 5% of the initial residual norm."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_GRADIENT_STEPS):
        squared_norm = residual @ residual
        if squared_norm <= (rhs @ rhs) / 400:
            break
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / squared_norm * direction
    return solution
