"""Fit small differentiable models on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the L-BFGS search direction from recent steps and their gradient differences."""
    if not history:
        return -gradient / max(1, np.linalg.norm(gradient))
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


def minimise(
    objective: Callable, x0: np.ndarray, steps: int = 100
) -> tuple[np.ndarray, float]:
    """Run L-BFGS and return the best point and its loss. ``objective`` returns (loss, gradient)."""
    point, history = x0, deque(maxlen=8)
    loss, gradient = objective(point)
    for _ in range(steps):
        step = _lbfgs_direction(gradient, history)
        for _ in range(30):
            new_loss, new_gradient = objective(point + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step = step / 2
        else:
            break
        if step @ (new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        improvement = loss - new_loss
        point = point + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= 1e-7 * abs(loss):
            break
    return point, loss


def fit_sigmoid(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Calibrate scores to probabilities with Platt scaling; return the slope, bias and loss.

    Targets are smoothed away from 0 and 1 to keep the slope finite on separable scores.
    """
    positives = np.count_nonzero(labels)
    negatives = np.count_nonzero(labels == 0)
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))

    def objective(params):
        logits = params[0] * scores + params[1]
        errors = sigmoid(logits) - targets
        loss = np.sum(np.logaddexp(0, logits) - targets * logits)
        return loss, np.array([errors @ scores, errors.sum()])

    (slope, bias), loss = minimise(objective, np.zeros(2))
    return float(slope), float(bias), float(loss)
