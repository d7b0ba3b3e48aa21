"""Logistic regression on the small, bounded matrices used to fit and calibrate models."""

import numpy as np

NEWTON_STEPS = 25


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    l2_penalty: float,
    sample_weight: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, float]:
    """Fit L2-regularized logistic regression with Newton's method and return the weights and intercept.

    ``targets`` range from 0 to 1, and ``sample_weight`` is the number of examples each row represents.
    """
    design = np.column_stack([features, np.ones(len(features), features.dtype)])
    penalty = np.append(np.full(features.shape[1], l2_penalty), 1e-6)
    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(design @ weights.astype(design.dtype))
        gradient = (sample_weight * (probs - targets)).astype(
            design.dtype
        ) @ design + penalty * weights
        scaled_design = (
            design
            * np.sqrt(sample_weight * probs * (1 - probs)).astype(design.dtype)[:, None]
        )
        step = np.linalg.solve(
            scaled_design.T @ scaled_design + np.diag(penalty), gradient
        )
        weights -= step
        if np.abs(step).max() < 1e-2:
            break
    return weights[:-1], float(weights[-1])
