"""A keyed table kept current by upserts, written as committed versions.

Layout under ``table_dir``:

    v=<n>/        the rows of commit n (Parquet)
    _commits/     one JSON row per commit: version, since (the version folder
                  holds everything that came after commit ``since``), n_rows,
                  and a mark for the caller's own use

A commit writes its own rows, together with those of the folders before it that
are no larger.  A table of any size is therefore held by few folders, a row is
written again only when its folder has doubled, and a small batch costs little
however large the table is.  Readers combine the folders that are in use.

A version folder is written first and committed afterwards, so readers and
restarts only ever see complete versions; writing the same version again
overwrites an identical folder, which makes retries idempotent.

How rows combine is up to the caller, by a function that may be applied to any
parts first and to the results again.  "Latest wins" by key is one: applying
snapshots one after another gives the same table as keeping, per key, the latest
row of the old table and all the snapshots together.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import Optional

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from peerstats.operators.versions import latest_versions

Combine = Callable[[DataFrame], DataFrame]
_COMMIT_SCHEMA = "version long, since long, n_rows long, through long"


def latest_by(key: str, order: str) -> Combine:
    """Keep the row with the greatest ``order`` per ``key``."""
    return lambda rows: latest_versions(rows, key, order)


def _commits_in_use(spark: SparkSession, table_dir: str, before: Optional[int] = None) -> list[Row]:
    """Commits whose folders make up the table (as of ``before``), the latest first."""
    try:
        commits = spark.read.schema(_COMMIT_SCHEMA).json(f"{table_dir}/_commits")
    except AnalysisException:
        return []
    if before is not None:
        commits = commits.filter(F.col("version") < F.lit(before))
    by_version = {r["version"]: r for r in commits.na.fill(0, ["since", "n_rows"]).collect()}
    used, at = [], max(by_version, default=0)
    while at:
        used.append(by_version[at])
        at = by_version[at]["since"]
    return used


def last_commit(spark: SparkSession, table_dir: str) -> Optional[tuple[int, Optional[int]]]:
    """``(version, mark)`` of the latest commit, or None."""
    used = _commits_in_use(spark, table_dir)
    return (used[0]["version"], used[0]["through"]) if used else None


def read_version(spark: SparkSession, table_dir: str, version: int) -> DataFrame:
    """The rows in the folder of one version."""
    return spark.read.parquet(f"{table_dir}/v={version}")


def read_current(spark: SparkSession, table_dir: str, combine: Combine) -> Optional[DataFrame]:
    """The table after its latest commit, or None before the first."""
    folders = [read_version(spark, table_dir, c["version"]) for c in _commits_in_use(spark, table_dir)]
    if len(folders) < 2:
        return folders[0] if folders else None
    return combine(reduce(DataFrame.unionByName, folders))


def commit_version(
    spark: SparkSession, table_dir: str, version: int, since: int = 0, n_rows: int = 0, mark: Optional[int] = None
) -> None:
    """Record version ``version`` as complete; by default it holds the whole table."""
    values = {"version": version, "since": since, "n_rows": n_rows, "through": mark}
    row = spark.range(1, numPartitions=1).select(*[F.lit(v).cast("long").alias(c) for c, v in values.items()])
    row.write.mode("append").json(f"{table_dir}/_commits")


def upsert_version(spark: SparkSession, updates: DataFrame, table_dir: str, version: int, combine: Combine) -> None:
    """Commit ``updates`` as version ``version``, merged with the folders before it that are no larger."""
    before = _commits_in_use(spark, table_dir, before=version)
    since = before[0]["version"] if before else 0
    rows, held = updates, updates.count()
    for commit in before:
        if commit["n_rows"] > held:
            break
        rows = rows.unionByName(read_version(spark, table_dir, commit["version"]))
        held += commit["n_rows"]
        since = commit["since"]
    combine(rows).write.mode("overwrite").parquet(f"{table_dir}/v={version}")
    commit_version(spark, table_dir, version, since, read_version(spark, table_dir, version).count())


def merge_snapshots(
    spark: SparkSession,
    snapshots: DataFrame,
    table_dir: str,
    key: str = "report_id",
    order: str = "exported_at",
) -> DataFrame:
    """Apply every snapshot file that hasn't been applied yet to the table at ``table_dir``.

    ``snapshots`` must come from files.  Applied files are listed under
    ``_files`` after their rows are committed, so a snapshot may arrive in parts
    or late.  A stop between the two steps only applies files again, which
    changes nothing.  Returns the current table.
    """
    # A file that was replaced counts as new.
    file = F.concat_ws("@", "_metadata.file_path", F.unix_micros("_metadata.file_modification_time").cast("string"))
    pending = snapshots.withColumn("__file", file)
    try:
        applied = spark.read.schema("__file string").json(f"{table_dir}/_files")
        pending = pending.join(applied, "__file", "left_anti")
    except AnalysisException:
        pass  # nothing applied yet
    combine = latest_by(key, order)
    files = pending.select("__file").distinct().checkpoint()
    if not files.isEmpty():
        commit = last_commit(spark, table_dir)
        version = 1 if commit is None else commit[0] + 1
        upsert_version(spark, pending.select(snapshots.columns), table_dir, version, combine)
        files.write.mode("append").json(f"{table_dir}/_files")
    current = read_current(spark, table_dir, combine)
    return combine(snapshots) if current is None else current
