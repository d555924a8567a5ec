"""L-BFGS / OWL-QN optimiser shared by the small models."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10
_MAX_BACKTRACKING_STEPS = 40


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    l1: np.ndarray | float = 0.0,
    max_steps: int = 200,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Return the point that minimises `objective` plus an L1 penalty, starting from `x0`.

    `objective` must return its value and gradient. Uses L-BFGS, or its orthant-wise variant OWL-QN
    (Andrew and Gao, 2007) where the penalty is non-zero.
    """

    def penalised_objective(x: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = objective(x)
        return loss + np.sum(l1 * np.abs(x)), gradient

    x, history, is_unpenalised = (
        x0.astype(float),
        deque(maxlen=_HISTORY_SIZE),
        np.equal(l1, 0),
    )
    loss, gradient = penalised_objective(x)
    for _ in range(max_steps):
        subgradient_at_zero = np.sign(gradient) * np.maximum(np.abs(gradient) - l1, 0)
        pseudo_gradient = np.where(
            x == 0, subgradient_at_zero, gradient + l1 * np.sign(x)
        )
        if not pseudo_gradient.any():
            break
        direction = -_apply_inverse_hessian(pseudo_gradient, history)
        direction *= is_unpenalised | (x != 0) | (direction * pseudo_gradient < 0)
        orthant = np.where(x == 0, -np.sign(pseudo_gradient), np.sign(x))
        for n_backtracks in range(_MAX_BACKTRACKING_STEPS):
            trial_x = x + direction / 2**n_backtracks
            trial_x *= is_unpenalised | (np.sign(trial_x) == orthant)
            trial_loss, trial_gradient = penalised_objective(trial_x)
            if trial_loss <= loss + 1e-4 * pseudo_gradient @ (trial_x - x):
                break
        else:
            break
        if (trial_x - x) @ (trial_gradient - gradient) > 1e-12:
            history.append((trial_x - x, trial_gradient - gradient))
        improvement, x, loss, gradient = (
            loss - trial_loss,
            trial_x,
            trial_loss,
            trial_gradient,
        )
        if improvement <= tolerance * abs(loss):
            break
    return x


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / np.linalg.norm(vector)
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ vector / (step @ gradient_delta))
        vector = vector - alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    vector = vector * (step @ gradient_delta / (gradient_delta @ gradient_delta))
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        vector = vector + step * (
            alpha - gradient_delta @ vector / (step @ gradient_delta)
        )
    return vector
