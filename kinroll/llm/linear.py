"""A small linear support vector machine, trained on a bounded sample."""

from __future__ import annotations

import numpy as np


def train_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4,
              steps: int = 150) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear SVM (squared hinge loss, classes balanced),
    by accelerated gradient descent on all rows of ``x`` at once."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = max(positive.mean(), 1e-9), max((~positive).mean(), 1e-9)
    balance = np.where(positive, 0.5 / share[0], 0.5 / share[1]).astype(np.float32) / len(y)
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    guess = np.ones(x.shape[1], np.float32)
    for _ in range(10):
        guess /= np.linalg.norm(guess)
        guess = x.T @ (balance * (x @ guess))
    rate = 1 / (2 * np.linalg.norm(guess) * 1.1 + penalty)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        slope = -2 * (x.T @ (balance * y * slack)) + penalty * ahead
        following = ahead - np.float32(rate) * slope
        ahead = following + np.float32(step / (step + 3)) * (following - w)
        w = following
    return w[:-1], float(w[-1])
