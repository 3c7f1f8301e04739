"""Weights that meet two sets of totals at once, by iterative proportional fitting.

Each pass scales the rows to their totals and then the columns to theirs.  Where the
table hangs together by few cells alone, such passes converge slowly; a Newton step on
the columns' factors then takes over whenever it comes closer.
"""

from __future__ import annotations

import numpy as np

#: Largest relative distance to a total at which the fit ends; rounding may stop it at EXACT_ENOUGH.
TOLERANCE = 1e-13
EXACT_ENOUGH = 1e-10


def fit_margins(counts: np.ndarray, row_totals: np.ndarray, column_totals: np.ndarray) -> np.ndarray:
    """Weight of one unit in each cell, a product of a row's and a column's factor.

    ``counts`` holds the units per cell.  Weighted counts add up to the totals, which
    must be those of some positive table with the same empty cells.
    """

    def columns(factors: np.ndarray) -> tuple[np.ndarray, float]:
        """Column sums once the rows meet their totals, and their largest distance from the columns' totals."""
        sums = (counts * factors * (row_totals / (counts @ factors))[:, None]).sum(axis=0)
        return sums, float(np.abs(sums / column_totals - 1).max(initial=0))

    factors = np.ones(counts.shape[1])
    sums, distance = columns(factors)
    before = np.inf
    while distance > TOLERANCE and not (distance < EXACT_ENOUGH and distance >= before):
        shares = counts * factors / (counts @ factors)[:, None]
        slopes = np.diag(sums) - shares.T @ (shares * row_totals[:, None])
        step = np.linalg.lstsq(slopes, column_totals - sums, rcond=1e-14)[0]
        scaled, newton = factors * column_totals / sums, factors * np.exp(np.clip(step, -3, 3))
        before = distance
        (sums, distance), factors = min(((columns(f), f) for f in (scaled, newton)), key=lambda found: found[0][1])
    return factors * (row_totals / (counts @ factors))[:, None]
