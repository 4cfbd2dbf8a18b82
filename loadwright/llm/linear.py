"""Linear classifiers on hashed text features, fitted on bounded samples.

Feature rows have unit length, which bounds the curvature of the loss and so gives the
step size: a fit needs no tuning and always gives the same result for the same rows.
"""

from __future__ import annotations

import numpy as np


def bucket_counts(hashes: np.ndarray, bits: int) -> np.ndarray:
    """How many 64-bit hashes fall in each of 2**bits buckets."""
    return np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)


def ngram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` characters or bytes."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = codes[:n].astype(np.uint64) + np.uint64(size << 40)
    for i in range(1, size):
        total = total * np.uint64(0x100000001B3) + codes[i : i + n]
    return total * np.uint64(0x9E3779B97F4A7C15)


def unit_row(counts: np.ndarray) -> np.ndarray:
    """Damped counts scaled to unit length, with a constant last entry for the intercept."""
    row = np.sqrt(counts, dtype=np.float32)
    norm = np.sqrt(row @ row)
    return np.append(row / norm if norm else row, np.float32(0.3))


def fit_linear(rows: np.ndarray, positive: np.ndarray, loss: str, penalty: float = 1e-5, steps: int = 400) -> np.ndarray:
    """Weights that separate positive rows from the others, by accelerated gradient descent.

    `loss` is "hinge" for a support vector machine (squared hinge) or "logistic".
    Both classes count alike, however many rows they have.
    """
    sign = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    weights = ahead = np.zeros(rows.shape[1], dtype=np.float32)
    step = 1 / ((2.2 if loss == "hinge" else 0.28) + penalty)
    for i in range(steps):
        margin = sign * (rows @ ahead)
        slope = 2 * np.maximum(0, 1 - margin) if loss == "hinge" else 1 / (1 + np.exp(np.clip(margin, -30, 30)))
        updated = ahead + step * ((sign * share * slope) @ rows - penalty * ahead)
        ahead = updated + (i / (i + 3)) * (updated - weights)
        weights = updated
    return weights


def fit_scale(scores: np.ndarray, positive: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept that turn scores into probabilities (Platt's method, with its smoothed targets)."""
    n = positive.sum()
    target = np.where(positive, (n + 1) / (n + 2), 1 / (len(positive) - n + 2))
    x, at = np.stack([scores, np.ones(len(scores))], axis=1).astype(float), np.array([1.0, 0.0])
    for _ in range(steps):
        p = probability(x @ at)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        at = at - np.clip(np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * at), -2, 2)
    return float(at[0]), float(at[1])


def probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))
