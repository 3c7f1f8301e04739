"""Exact ranks and quantiles that hold however large a group is.

Amounts, ratios and rents are typed in, so even a group with most of the rows has
few distinct ones: ``counted`` reduces the rows to distinct values with their
number, and ``count_quantiles`` reads the quantiles off these counts.

Shares and other computed values differ from row to row.  ``value_ranks`` cuts the
values of every group into parts by their leading bits, so that a group with many
values spans many tasks; running counts tell how many values lie below each part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Parts into which values between a power of two and the next are cut, and a size beyond which they aren't cut.
PARTS_PER_OCTAVE = 1 << 12
UNCUT = 1e290


def counted(df: DataFrame, *columns: str | Column) -> DataFrame:
    """The distinct combinations of ``columns`` with their number of rows ``n``."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))


def count_quantiles(value: str, probs: Sequence[float]) -> Column:
    """Array of type-7 quantiles of ``value`` over ``counted`` rows (an aggregate); null values don't count."""
    return F.percentile(value, [float(p) for p in probs], F.col("n"))


def leading_bits(value: Column) -> Column:
    """``value`` rounded to its leading bits, which never puts two values in another order."""
    # The first difference rounds away the trailing bits, the second one leaves the leading ones.
    shifted = value * F.lit(float((1 << 53) // PARTS_PER_OCTAVE + 1))
    return F.when(F.abs(value) < UNCUT, shifted - (shifted - value)).otherwise(value)


def value_ranks(df: DataFrame, group: str | Column, value: str) -> DataFrame:
    """``(g, v, n, below, total)`` per distinct non-null ``value`` of each group.

    ``n`` rows of the group have the value, ``below`` have a smaller one and
    ``total`` have any.  A null group is a group.
    """
    g = (F.col(group) if isinstance(group, str) else group).alias("g")
    counts = counted(df.filter(F.col(value).isNotNull()), g, F.col(value).cast("double").alias("v"))
    values = counts.withColumn("part", leading_bits(F.col("v")))
    in_group = Window.partitionBy("g")
    offsets = (
        values.groupBy("g", "part")
        .agg(F.sum("n").alias("in_part"))
        .select(
            F.col("g").alias("og"),
            F.col("part").alias("opart"),
            (F.sum("in_part").over(in_group.orderBy("part")) - F.col("in_part")).alias("before"),
            F.sum("in_part").over(in_group).alias("total"),
        )
    )
    within = Window.partitionBy("g", "part").orderBy("v")
    return (
        values.withColumn("upto", F.sum("n").over(within))
        .join(offsets, F.col("g").eqNullSafe(F.col("og")) & (F.col("part") == F.col("opart")))
        .select("g", "v", "n", (F.col("before") + F.col("upto") - F.col("n")).alias("below"), "total")
    )


def grouped_quantiles(df: DataFrame, group: str | Column, value: str, probs: Sequence[float], name: str) -> DataFrame:
    """``(g, n, name)``: number and array of type-7 quantiles of the non-null ``value``s of each group.

    A null group is a group; groups without a value have no row.
    """
    ranked = value_ranks(df, group, value)
    held = lambda rank: F.max(F.when((rank >= F.col("below")) & (rank < F.col("below") + F.col("n")), F.col("v")))
    found = []
    for p in probs:
        rank = (F.col("total") - 1) * F.lit(float(p))
        low, high = held(F.floor(rank)), held(F.ceil(rank))
        share = F.max(rank - F.floor(rank))
        found.append(low + (high - low) * share)
    return ranked.groupBy("g").agg(F.max("total").alias("n"), F.array(*found).alias(name))


def all_quantiles(df: DataFrame, value: str, probs: Sequence[float], name: str = "q") -> DataFrame:
    """One row: array of type-7 quantiles of all non-null ``value``s, null if there are none.

    Suited to typed-in values, of which few are distinct.
    """
    return counted(df, value).agg(count_quantiles(value, probs).alias(name))


def with_medians(summary: DataFrame, df: DataFrame, group: str, medians: dict[str, str]) -> DataFrame:
    """``summary`` (one row per ``group``) with the exact median of each column named in ``medians``."""
    for name, value in medians.items():
        found = grouped_quantiles(df, group, value, [0.5], "q").select(F.col("g").alias("__g"), F.col("q")[0].alias(name))
        summary = summary.join(found, F.col(group).eqNullSafe(F.col("__g")), "left").drop("__g")
    return summary
