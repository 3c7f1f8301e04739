"""Gaussian kernel density on an evenly spaced grid, and its default bandwidth.

The exact curve is ``f(g) = sum_i exp(-((g - x_i) / h)^2 / 2) / (n h sqrt(2 pi))``
at 512 points from the minimum to the maximum.  Values are first counted
by distinct value (a map-side combined aggregate), and each distinct value
only emits the grid points within ``KERNEL_REACH`` bandwidths: further out
its term is exactly 0.0 in double precision, so nothing is lost.  The sums
per grid point are again combined map-side.

The binned curve first spreads every value linearly over the two nearest
centres of a fine grid of width ``h / BIN_FRACTION``.  The number of occupied
bins is bounded by the range over the bin width, and each bin reaches a fixed
number of grid points, so the work after the first aggregate is bounded by a
constant however many rows there are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerstats.operators.stats import exact_quantiles, with_scalars

GRID_POINTS = 512
# exp(-x^2 / 2) is exactly 0.0 in double precision for x beyond about 38.6.
KERNEL_REACH = 39.0
# Bin width of the binned curve, as a fraction of the bandwidth.
BIN_FRACTION = 16
_SQRT_2PI = math.sqrt(2.0 * math.pi)


def bandwidth_stats(values: DataFrame, value: str, order: str) -> DataFrame:
    """One row: ``n``, ``sd``, ``iqr``, ``bandwidth`` plus ``x_min``, ``x_max``, ``median``.

    The bandwidth is Silverman's rule of thumb ``0.9 * min(sd, iqr / 1.34) *
    n^(-1/5)``; a zero minimum falls back to sd, then to the absolute first
    value in ``order``, then to 1.  With fewer than two values sd and the
    bandwidth are null.  ``values`` should hold only finite, non-null values.
    """
    x = F.col(value)
    stats = values.agg(
        F.count(x).alias("n"),
        F.stddev_samp(x).alias("sd_all"),
        exact_quantiles(x, (0.25, 0.5, 0.75)).alias("q"),
        F.min_by(x, F.col(order)).alias("first_value"),
        F.min(x).alias("x_min"),
        F.max(x).alias("x_max"),
    )
    n = F.col("n")
    sd = F.when(n >= 2, F.col("sd_all"))
    iqr = F.col("q")[2] - F.col("q")[0]
    low = F.least(sd, iqr / 1.34)
    low = (
        F.when(low != 0, low)
        .when(sd != 0, sd)
        .when(F.abs(F.col("first_value")) != 0, F.abs(F.col("first_value")))
        .otherwise(F.lit(1.0))
    )
    bandwidth = F.when(n >= 2, F.lit(0.9) * low * F.pow(n.cast("double"), F.lit(-0.2)))
    return stats.select(
        n.cast("long").alias("n"),
        sd.alias("sd"),
        iqr.alias("iqr"),
        bandwidth.alias("bandwidth"),
        F.col("x_min"),
        F.col("x_max"),
        F.col("q")[1].alias("median"),
    )


def _grid_value(index: Column, x_min: Column, x_max: Column) -> Column:
    return x_min + (index - F.lit(1)) * (x_max - x_min) / F.lit(GRID_POINTS - 1)


def _reachable_indices(center: Column, x_min: Column, x_max: Column, h: Column) -> Column:
    """Grid indices within ``KERNEL_REACH`` bandwidths of ``center``."""
    span = (x_max - x_min) / F.lit(GRID_POINTS - 1)
    lo = F.greatest(F.lit(1), (F.ceil((center - F.lit(KERNEL_REACH) * h - x_min) / span) + 1).cast("int"))
    hi = F.least(F.lit(GRID_POINTS), (F.floor((center + F.lit(KERNEL_REACH) * h - x_min) / span) + 1).cast("int"))
    every = F.sequence(F.lit(1), F.lit(GRID_POINTS))
    # A zero span means every grid point sits at the single value.
    return F.when(span > 0, F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))).otherwise(every)


def _curve(weights: DataFrame, stats: DataFrame) -> DataFrame:
    """Sum the kernel of weighted centres ``(center, w)`` onto the grid."""
    names = ["n", "bandwidth", "x_min", "x_max"]
    w = with_scalars(weights, stats, names)
    h, x_min, x_max = F.col("bandwidth"), F.col("x_min"), F.col("x_max")
    terms = w.select(
        F.explode(_reachable_indices(F.col("center"), x_min, x_max, h)).alias("grid_index"),
        F.col("center"),
        F.col("w"),
        h,
        x_min,
        x_max,
    ).select(
        "grid_index",
        (
            F.col("w")
            * F.exp(F.lit(-0.5) * F.pow((_grid_value(F.col("grid_index"), x_min, x_max) - F.col("center")) / h, 2))
        ).alias("term"),
    )
    sums = terms.groupBy("grid_index").agg(F.sum("term").alias("total"))
    grid = (
        stats.filter(F.col("n") >= 2)
        .select(F.explode(F.sequence(F.lit(1), F.lit(GRID_POINTS))).alias("grid_index"), *names)
    )
    return (
        grid.join(sums, "grid_index", "left")
        .select(
            F.col("grid_index").cast("long").alias("grid_index"),
            _grid_value(F.col("grid_index"), F.col("x_min"), F.col("x_max")).alias("grid_value"),
            (
                F.coalesce(F.col("total"), F.lit(0.0))
                / (F.col("n") * F.col("bandwidth") * F.lit(_SQRT_2PI))
            ).alias("density"),
        )
    )


def exact_density(values: DataFrame, value: str, stats: DataFrame) -> DataFrame:
    """``(grid_index, grid_value, density)`` for the 512-point exact curve; no rows when n < 2."""
    weights = values.groupBy(F.col(value).alias("center")).agg(F.count(F.lit(1)).cast("double").alias("w"))
    return _curve(weights, stats)


def binned_density(values: DataFrame, value: str, stats: DataFrame) -> DataFrame:
    """The same grid, from linearly binned values (bins of width ``h / BIN_FRACTION``)."""
    v = with_scalars(values.select(F.col(value).alias("x")), stats, ["bandwidth", "x_min"])
    width = F.col("bandwidth") / F.lit(BIN_FRACTION)
    pos = (F.col("x") - F.col("x_min")) / width
    base = F.floor(pos)
    frac = pos - base
    split = v.select(
        F.explode(
            F.array(
                F.struct(base.alias("bin"), (F.lit(1.0) - frac).alias("w")),
                F.struct((base + 1).alias("bin"), frac.alias("w")),
            )
        ).alias("part"),
        F.col("bandwidth"),
        F.col("x_min"),
    ).filter(F.col("part.w") > 0)
    bins = split.groupBy(F.col("part.bin").alias("bin")).agg(F.sum("part.w").alias("w"))
    centers = with_scalars(bins, stats, ["bandwidth", "x_min"]).select(
        (F.col("x_min") + F.col("bin") * F.col("bandwidth") / F.lit(BIN_FRACTION)).alias("center"), "w"
    )
    return _curve(centers, stats)
