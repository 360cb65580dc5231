"""Ridge regression whose penalty comes from the data."""

from __future__ import annotations

import numpy as np


def evidence_ridge(gram: np.ndarray, cross: np.ndarray, square: float, rows: int) -> tuple[np.ndarray, float, float]:
    """Weights and precisions of ``y = X w + noise`` with a normal prior on the weights.

    Takes the sums ``X'X``, ``X'y`` and ``y'y`` over ``rows`` rows. Returns the
    posterior mean of the weights, the noise precision and the weight precision
    that make ``y`` most likely once the weights are integrated out. For a fixed
    ratio of the two the best noise precision is known, so only that ratio is
    searched: first on a grid, which finds the highest of several peaks, then by
    halving. If no input helps, the ratio ends at the grid's edge and the weights near 0.
    """
    sizes, axes = np.linalg.eigh(gram)
    sizes, along = np.maximum(sizes, 0), axes.T @ cross

    def rest(ratio):
        return square - (along ** 2 / (sizes + ratio)).sum()

    def likelihood(log_ratio):
        ratio = np.exp(log_ratio)
        return len(sizes) * log_ratio - np.log(sizes + ratio).sum() - rows * np.log(rest(ratio))

    def slope(log_ratio):
        ratio = np.exp(log_ratio)
        return (sizes / (sizes + ratio)).sum() - rows * ratio * (along ** 2 / (sizes + ratio) ** 2).sum() / rest(ratio)

    grid = np.linspace(-30, 30, 1201) + np.log(max(sizes.max(), 1e-300))
    best = int(np.argmax([likelihood(g) for g in grid]))
    low, high = grid[max(best - 1, 0)], grid[min(best + 1, len(grid) - 1)]
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    ratio = float(np.exp(low))
    noise = rows / rest(ratio)
    return axes @ (along / (sizes + ratio)), float(noise), float(ratio * noise)
