"""Snapshot history of keyed records: current versions, version chains, audits.

An export snapshot re-emits every report it carries; a report edited
between snapshots reappears under the same key with a later snapshot time.
These operators keep the latest version per key, number the versions and
say which fields changed, and count what each snapshot added.

All of them shuffle once on the record key, whose groups are bounded by
the number of snapshots; per-snapshot counts are combined map-side before
their (small) final shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    Rows tied on ``(key, order)`` must be identical (exact repeats), so any
    of them may be kept.  Planned as a top-1 window per key, which Spark
    pre-limits on the map side before the shuffle; columns the caller does
    not use are pruned below it.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") == 1).drop("__rank")


def version_history(df: DataFrame, key: str, order: str, tracked: Sequence[str]) -> DataFrame:
    """One row per distinct ``(key, order)`` with its version chain.

    ``version`` numbers a key's snapshots from 1, ``valid_to`` is the next
    version's ``order`` (null for the last), ``is_current`` marks the last,
    and ``changed`` lists the ``tracked`` columns, in the given order, whose
    value differs from the previous version (null equals null).
    """
    w = Window.partitionBy(key).orderBy(order)
    # Repeated rows are told by their neighbour, which needs no shuffle beside that of the windows.
    distinct = (
        df.select(key, order, *tracked)
        .withColumn("__repeats", (F.row_number().over(w) > 1) & F.lag(F.col(order)).over(w).eqNullSafe(F.col(order)))
        .filter(~F.col("__repeats"))
        .drop("__repeats")
    )
    prev = {c: F.lag(F.col(c)).over(w) for c in tracked}
    flags = [F.when(~F.col(c).eqNullSafe(prev[c]), F.lit(c)) for c in tracked]
    first = F.row_number().over(w) == 1
    changed = F.when(first, F.array().cast("array<string>")).otherwise(F.filter(F.array(*flags), lambda x: x.isNotNull()))
    return distinct.select(
        F.col(key),
        F.col(order),
        F.row_number().over(w).cast("int").alias("version"),
        F.lead(F.col(order)).over(w).alias("valid_to"),
        F.lead(F.col(order)).over(w).isNull().alias("is_current"),
        changed.alias("changed"),
    )


def snapshot_changes(df: DataFrame, key: str, snapshot: str, weight: str | None = None) -> DataFrame:
    """Per snapshot: rows, distinct keys, keys new in it, keys re-emitted, repeated rows.

    ``weight`` names a column of pre-counted rows when ``df`` is already
    reduced to counts per (key, snapshot).
    """
    rows = F.sum(weight) if weight else F.count(F.lit(1))
    pairs = df.groupBy(key, snapshot).agg(rows.alias("rows"))
    first_seen = F.min(snapshot).over(Window.partitionBy(key))
    marked = pairs.withColumn("is_new", (F.col(snapshot) == first_seen).cast("long"))
    return marked.groupBy(snapshot).agg(
        F.sum("rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_reports"),
        F.sum("is_new").cast("long").alias("new_reports"),
    ).select(
        snapshot,
        "n_rows",
        "n_reports",
        "new_reports",
        (F.col("n_reports") - F.col("new_reports")).alias("edited_reports"),
        (F.col("n_rows") - F.col("n_reports")).alias("repeated_rows"),
    )


def duplicate_audit(df: DataFrame, key: str, snapshot: str) -> DataFrame:
    """One row: rows, distinct rows, keys, keys seen in several snapshots, snapshots.

    Rows equal in ``(key, snapshot)`` are exact repeats of one another, so
    distinct rows are counted as distinct ``(key, snapshot)`` pairs, which
    shuffles only the two key columns instead of every column.
    """
    pairs = df.groupBy(key, snapshot).agg(F.count(F.lit(1)).alias("rows"))
    per_key = pairs.groupBy(key).agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("pairs"),
        F.min(snapshot).alias("first"),
        F.max(snapshot).alias("last"),
    )
    snapshots = pairs.select(snapshot).distinct().agg(F.count(F.lit(1)).cast("long").alias("n_snapshots"))
    totals = per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("n_distinct_rows"),
        F.count(F.lit(1)).cast("long").alias("n_reports"),
        F.count(F.when(F.col("pairs") > 1, F.lit(1))).cast("long").alias("n_edited_reports"),
        F.min("first").alias("first_snapshot"),
        F.max("last").alias("last_snapshot"),
    )
    from peerstats.operators.stats import with_scalars

    out = with_scalars(totals, snapshots, ["n_snapshots"])
    return out.select(
        "n_rows", "n_distinct_rows", "n_reports", "n_edited_reports", "n_snapshots", "first_snapshot", "last_snapshot"
    )
