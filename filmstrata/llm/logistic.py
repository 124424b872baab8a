"""Logistic regression on a small dataset of individual or count-weighted examples."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_strength: float,
    prior_mean: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Fit logistic regression weights using Newton's method. `targets` may be probabilities.

    L2 regularisation shrinks the weights towards `prior_mean`.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        penalty = l2_strength * np.square(weights - prior_mean).sum() / 2
        return sample_weights @ (np.logaddexp(0, logits) - targets * logits) + penalty

    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - targets)) + l2_strength * (
            weights - prior_mean
        )
        hessian = (features.T * (sample_weights * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + l2_strength * np.eye(len(weights)), gradient)
        while np.abs(step).max() > 1e-7 and loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() <= 1e-7:
            break
    return weights
