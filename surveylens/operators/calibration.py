"""Calibration of weights to known totals of several margins at once."""

from __future__ import annotations

import numpy as np

# A factor this far below its weight tends to zero: the totals leave no room for its cell.
VANISHED = 1e-9


def raking_factors(members: np.ndarray, weights: np.ndarray, totals: np.ndarray) -> np.ndarray | None:
    """One positive factor per cell that makes the weighted cells meet all totals; None if none do.

    ``members`` has a row per cell and a column per category, 1 where the cell belongs to it. A
    factor is the product of one positive multiplier per category of the cell, which makes the
    factors unique. They are the minimum of a convex function, found by Newton steps. If the
    totals can only be met by emptying a cell, or not at all, the steps never settle.
    """
    if not len(members):
        return np.ones(0)
    members, scale = members.astype(float), float(totals.max())
    weights, totals = weights / scale, totals / scale

    def height(exponents: np.ndarray) -> float:
        with np.errstate(over="ignore"):
            return float(weights @ np.exp(members @ exponents) - totals @ exponents)

    exponents = np.zeros(members.shape[1])
    for _ in range(100):
        current = weights * np.exp(members @ exponents)
        sums = members.T @ current
        # Scaled by its diagonal, the matrix keeps small categories apart from rounding errors.
        root = 1 / np.sqrt(sums)
        curve = (members.T * current) @ members * root[:, None] * root
        step = root * np.linalg.lstsq(curve, root * (totals - sums), rcond=1e-12)[0]
        change = float(np.abs(members @ step).max())
        size, start, slope = 1.0, height(exponents), float((totals - sums) @ step)
        while size > 1e-6 and change > 1e-6 and not height(exponents + size * step) <= start - 1e-4 * size * slope:
            size /= 2
        exponents = exponents + size * step
        factors = np.exp(members @ exponents)
        if not np.isfinite(factors).all() or factors.min() < VANISHED:
            return None
        if change < 1e-9:
            met = np.allclose(members.T @ (weights * factors), totals, rtol=1e-8, atol=0)
            return factors if met else None
    return None
