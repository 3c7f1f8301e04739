"""Summaries, exact and approximate quantiles, and quartile bands.

Exact quantiles interpolate linearly at 0-based rank ``(n - 1) * p`` (Hyndman
and Fan type 7).  Groups with a bounded number of distinct values use Spark's
``percentile`` aggregate, whose memory grows with that number.  Quantiles over a
whole table, and those of groups that may hold most of its rows, come from
``quantiles``, which counts or spreads the values first.  Approximate variants use
``percentile_approx`` (a bounded-size sketch per group).

Global statistics are attached to rows with a scalar subquery
(``DataFrame.scalar()``): Spark runs the one-row aggregate first and reads
its value as a constant, so no join is planned.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerstats.operators.quantiles import all_quantiles

# Probabilities k / 20 for k = 1..20; built by division so the last is exactly 1.
PROFILE_PROBS: tuple[float, ...] = tuple(k / 20 for k in range(1, 21))
QUARTILE_PROBS: tuple[float, ...] = (0.25, 0.5, 0.75)

# Relative rank accuracy of the approximate quantile sketch: 1 / accuracy of n.
APPROX_ACCURACY = 10_000


def exact_quantiles(col: Column | str, probs: Sequence[float]) -> Column:
    """Array of type-7 quantiles of the non-null values (an aggregate expression)."""
    return F.percentile(F.col(col) if isinstance(col, str) else col, [float(p) for p in probs])


def approx_quantiles(col: Column | str, probs: Sequence[float], accuracy: int = APPROX_ACCURACY) -> Column:
    """Array of approximate quantiles with rank error at most ``n / accuracy``."""
    return F.percentile_approx(F.col(col) if isinstance(col, str) else col, [float(p) for p in probs], accuracy)


def quantile_profile(
    df: DataFrame, value: str, probs: Sequence[float] = PROFILE_PROBS, approximate: bool = False
) -> DataFrame:
    """One ``(prob, value)`` row per probability over all non-null ``value``s.

    Every probability gets a row; with no values the quantiles are null.
    """
    n = len(probs)
    found = df.agg(approx_quantiles(value, probs).alias("q")) if approximate else all_quantiles(df, value, probs)
    empty = F.array_repeat(F.lit(None).cast("double"), n)
    prob_lookup = F.array(*[F.lit(float(p)) for p in probs])
    return (
        found.select(F.posexplode(F.coalesce(F.col("q"), empty)).alias("pos", "value"))
        .select(prob_lookup[F.col("pos")].alias("prob"), F.col("value").cast("double").alias("value"))
    )


def exact_mean(col: Column | str, decimal_type: str = "decimal(38,18)") -> Column:
    """Mean computed with an exact decimal sum and rounded to double once.

    Groups with mathematically equal means get bit-identical doubles, which
    matters when the mean is later compared strictly with quantiles of other
    groups' means.  Suited to bounded values such as ratios; the sum must fit
    the decimal type.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.avg(c.cast(decimal_type)).cast("double")


def quartile_band(value: Column, q25: Column, q50: Column, q75: Column) -> Column:
    """1 plus the number of quartiles strictly below ``value``; null if any input is null."""
    return (
        F.lit(1)
        + (q25 < value).cast("int")
        + (q50 < value).cast("int")
        + (q75 < value).cast("int")
    ).cast("int")


def with_scalars(df: DataFrame, stats: DataFrame, names: Iterable[str]) -> DataFrame:
    """Attach the columns ``names`` of the one-row ``stats`` to every row of ``df``.

    ``stats`` must be a global aggregate (exactly one row).  The values are
    read through one scalar subquery, planned once and reused.
    """
    names = list(names)
    packed = stats.select(F.struct(*[F.col(n) for n in names]).alias("s")).scalar()
    return df.withColumns({n: packed.getField(n) for n in names})


def quartile_columns(q: Column) -> dict[str, Column]:
    """Split a three-element quantile array into q25, q50 and q75 columns."""
    return {"q25": q[0], "q50": q[1], "q75": q[2]}
