"""Tables with subtotals in which no small cell can be read or worked out.

Every combination of the traits, and every total over some of them, is a cell.  A cell
and the cells that split it by one further trait form a line, whose counts add up; a
line with a single hidden cell gives that cell away by subtraction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_hidden_cells(cells: DataFrame, traits: Sequence[str], least: int) -> DataFrame:
    """``cells`` with a column ``hidden``: counts ``n`` below ``least``, and what must go with them.

    ``cells`` has the traits and, for each, a boolean ``by_<trait>`` that tells whether the
    cell is of one value of it (null is a value) or of all.  In rounds, every line with
    one hidden cell also hides its smallest shown one, ties going to the smallest value
    of the trait that splits the line, null first.  A cell is in as many lines as there
    are traits, so a round costs one aggregate, whatever the number of values.
    """
    flags = [f"by_{t}" for t in traits]
    cell = F.struct(*flags, *traits)

    def line(split: str) -> Column:
        """What the cells of a line split by one trait have in common, with that trait's name."""
        same = [F.when(F.lit(t != split), F.col(c)).alias(c) for t in traits for c in (f"by_{t}", t)]
        return F.struct(F.lit(split).alias("split"), *same)

    current = cells.withColumn("hidden", F.col("n") < least).checkpoint()
    while True:
        lines = current.select(
            cell.alias("cell"), "n", "hidden", F.explode(F.array(*[F.struct(line(t).alias("line"), F.col(t).alias("value")) for t in traits])).alias("in")
        )
        shown = F.when(~F.col("hidden"), F.struct("n", "in.value", "cell"))
        more = (
            lines.groupBy("in.line")
            .agg(F.count_if("hidden").alias("n_hidden"), F.min(shown).alias("smallest"))
            .filter("n_hidden = 1 AND smallest IS NOT NULL")
            .select(F.col("smallest.cell").alias("also"))
            .distinct()
            .checkpoint()
        )
        if more.isEmpty():
            return current
        joined = current.join(more, cell == F.col("also"), "left")  # nulls inside structs are equal
        current = joined.withColumn("hidden", F.col("hidden") | F.col("also").isNotNull()).drop("also").checkpoint()
