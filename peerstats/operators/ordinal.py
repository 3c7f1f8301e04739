"""Stable 1-based row numbers over a total order, without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  Instead the rows are range-partitioned on the ordering keys (Spark
samples the keys to balance the ranges), sorted within each range, and
numbered locally; each range's offset is the number of rows in the ranges
before it, a table with one row per partition that is broadcast back.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_ordinal(df: DataFrame, order: Sequence[str], name: str = "ordinal", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (which must be unique per row)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample, and two evaluations of the same range
    # exchange may sample differently; the numbered ranges are checkpointed
    # once so that the partition sizes and the local numbers describe the
    # same partitioning.
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint()
    )
    sizes = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    # One row per partition: small by construction, so a single ordered window is fine.
    offsets = sizes.select(
        "__part",
        (F.sum("__size").over(Window.orderBy("__part")) - F.col("__size")).alias("__offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "__part")
        .withColumn(name, (F.col("__offset") + F.col("__local") + 1).cast("long"))
        .drop("__part", "__local", "__offset")
    )
