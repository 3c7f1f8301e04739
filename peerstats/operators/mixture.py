"""Two-component Gaussian mixture of one weighted variable, fitted by EM.

The values are counted in bins of fixed number, one distributed aggregate, and
EM runs on the bins' mean values and weights until the likelihood stops
rising.  What reaches the Spark driver depends on the number of bins alone.
The start is deterministic: means at the weighted 25% and 75% quantiles, both
variances the overall variance, equal weights.  The result therefore does not
depend on how the input is partitioned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VARIANCE_FLOOR = 1e-9
BINS = 4096
_HALF_LOG_2PI = 0.5 * math.log(2 * math.pi)


@dataclass(frozen=True)
class Mixture:
    """Weights, means and variances of the low (``0``) and high (``1``) component."""

    weight: tuple[float, float]
    mean: tuple[float, float]
    variance: tuple[float, float]
    log_likelihood: float
    iterations: int


def _log_terms(x: Column, m: Mixture) -> tuple[Column, Column]:
    """log(weight_k * N(x | mean_k, variance_k)) for both components."""
    out = []
    for k in (0, 1):
        out.append(
            F.lit(math.log(m.weight[k]) - 0.5 * math.log(m.variance[k]) - _HALF_LOG_2PI)
            - (x - F.lit(m.mean[k])) * (x - F.lit(m.mean[k])) / F.lit(2.0 * m.variance[k])
        )
    return out[0], out[1]


def high_probability(x: Column, m: Mixture) -> Column:
    """Posterior probability that ``x`` belongs to the high component."""
    a, b = _log_terms(x, m)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(a - b))


def fit_two_gaussians(values: DataFrame, value: str, weight: str, tol: float = 1e-12, bins: int = BINS) -> Mixture | None:
    """Fit the mixture to ``value`` weighted by ``weight`` (rows with a null value or no weight ignored).

    A value is replaced by the mean of its bin, which moves it by less than the
    range of the values over ``bins``.  EM never lowers the likelihood, so it
    ends once a step raises the log-likelihood per unit weight by less than ``tol``.
    None without values to fit.
    """
    data = values.select(F.col(value).cast("double").alias("x"), F.col(weight).cast("double").alias("w"))
    data = data.filter(F.col("x").isNotNull() & ~F.isnan("x") & (F.col("w") > 0))
    low, high = data.agg(F.min("x"), F.max("x")).first()
    if low is None:
        return None
    bin_of = F.floor((F.col("x") - F.lit(low)) * F.lit(bins / max(high - low, VARIANCE_FLOOR)))
    counted = data.groupBy(bin_of.alias("bin")).agg(F.sum("w").alias("w"), (F.sum(F.col("w") * F.col("x")) / F.sum("w")).alias("x"))
    rows = np.array(sorted((r["x"], r["w"]) for r in counted.collect()))
    return _fit(rows[:, 0], rows[:, 1], tol)


def _fit(x: np.ndarray, w: np.ndarray, tol: float) -> Mixture:
    total, cumulated = w.sum(), np.cumsum(w)
    mean = np.array([x[np.searchsorted(cumulated, p * total)] for p in (0.25, 0.75)])
    spread = max((w * x * x).sum() / total - ((w * x).sum() / total) ** 2, VARIANCE_FLOOR)
    share, variance, before, steps = np.full(2, 0.5), np.full(2, spread), -np.inf, 0
    while True:
        logs = np.log(share) - 0.5 * np.log(variance) - _HALF_LOG_2PI - (x[:, None] - mean) ** 2 / (2 * variance)
        density = np.logaddexp(logs[:, 0], logs[:, 1])
        likelihood = float((w * density).sum())
        if likelihood - before < tol * total:
            break
        before, steps = likelihood, steps + 1
        parts = np.exp(logs - density[:, None]) * w[:, None]
        sizes = np.maximum(parts.sum(axis=0), 1e-300)
        share = np.maximum(sizes / total, 1e-300)
        mean = (parts * x[:, None]).sum(axis=0) / sizes
        variance = np.maximum((parts * (x[:, None] - mean) ** 2).sum(axis=0) / sizes, VARIANCE_FLOOR)
    order = np.argsort(mean, kind="stable")
    pair = lambda v: tuple(v[order].tolist())
    return Mixture(pair(share), pair(mean), pair(variance), likelihood, steps)
