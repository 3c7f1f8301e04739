"""Cuts of a series into stretches of equal level, at the least squared error plus a price per stretch."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: Costs that differ by no more are equal.
TIE = 1e-9


def cheapest_cut(counts: Sequence[float], means: Sequence[float], spreads: Sequence[float], price: float) -> list[int]:
    """Where the stretches of the cheapest cut begin, the first at 0.

    A point of the series stands for ``counts`` values with the given mean and sum of
    squared deviations from it.  Of cuts that cost the same, the one with the fewest
    stretches wins, then the one whose second stretch begins first, then its third,
    and so on.  Time grows with the cube of the series' length at worst.
    """
    n = np.asarray(counts, dtype=float)
    centred = np.asarray(means, dtype=float) - np.average(means, weights=n)
    sums = np.concatenate(([[0.0] * 3], np.cumsum(np.stack([n, n * centred, n * centred**2 + np.asarray(spreads)], axis=1), axis=0)))
    size = len(n)

    def cost(start: int, ends: np.ndarray) -> np.ndarray:
        """Cost of a stretch from ``start`` to just before each of ``ends``."""
        total, first, second = (sums[ends] - sums[start]).T
        return np.maximum(second - first**2 / total, 0.0) + price

    # rest[p][i]: least cost of the points from i on in p stretches.
    rest = [np.where(np.arange(size + 1) == size, 0.0, np.inf)]
    while len(rest) <= size:
        after = rest[-1]
        rest.append(np.array([(cost(i, np.arange(i + 1, size + 1)) + after[i + 1 :]).min() for i in range(size)] + [np.inf]))
        if price * (len(rest) - 1) > min(r[0] for r in rest) + TIE:
            break  # more stretches cost more than the best cut even without any error
    most = min(r[0] for r in rest) + TIE
    left = next(p for p, r in enumerate(rest) if r[0] <= most)
    starts, spent = [0], 0.0
    while left > 1:
        ends = np.arange(starts[-1] + 1, size + 1)
        paid = spent + cost(starts[-1], ends)
        at = int(np.flatnonzero(paid + rest[left - 1][ends] <= most)[0])
        starts.append(int(ends[at]))
        spent, left = float(paid[at]), left - 1
    return starts
