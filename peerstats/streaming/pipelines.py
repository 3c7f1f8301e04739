"""Structured Streaming versions of the report's merge and cleaning jobs.

Each pipeline reads a raw table as a stream of Parquet files and upserts every
micro-batch into a keyed, versioned table (version = batch id + 1, so a replayed
batch rewrites the same version).  What a batch writes is in proportion to the
batch.  The derived table is published from the keyed one when the available
input is processed, or after each batch where readers follow it live.  The
stream's checkpoint records which files each batch read, so a restart neither
loses nor repeats input, and results do not depend on where batches were cut.
No pipeline keeps state in Spark's state store.
"""

from __future__ import annotations

from typing import Callable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerstats.operators.versions import snapshot_changes
from peerstats.plans import stipends, survey
from peerstats.sources.tables import PLACED, named_by_place, table_path
from peerstats.streaming.merge import (
    Combine,
    commit_version,
    last_commit,
    latest_by,
    read_current,
    read_version,
    upsert_version,
)

Derive = Callable[[DataFrame], DataFrame]


def read_stream(spark: SparkSession, source_dir: str, table: str, max_files: Optional[int] = None) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``source_dir`` (schema taken from the table).

    A table stored as a folder of part files is streamed file by file
    (``max_files`` per batch); a table stored as a single file is picked out
    of ``source_dir`` by name.  Columns declared by their place are found there,
    whatever their header.
    """
    path = table_path(source_dir, table)
    snapshot = spark.read.parquet(path)
    reader = spark.readStream.schema(snapshot.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = snapshot.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{table}.parquet"):
        stream = reader.option("pathGlobFilter", f"{table}.parquet").parquet(source_dir)
    else:
        stream = reader.parquet(path)
    return named_by_place(stream, PLACED.get(table, {}))


def _publish(df: DataFrame, out_dir: str, version: int, mark: Optional[int] = None) -> None:
    df.write.mode("overwrite").parquet(f"{out_dir}/v={version}")
    commit_version(df.sparkSession, out_dir, version, mark=mark)


def read_published(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest published version of a pipeline's output."""
    commit = last_commit(spark, out_dir)
    if commit is None:
        raise RuntimeError(f"nothing published yet under {out_dir}")
    return read_version(spark, out_dir, commit[0])


def run_upsert_pipeline(
    stream: DataFrame,
    work_dir: str,
    combine: Combine,
    derive: Optional[Derive] = None,
    prepare: Optional[Derive] = None,
    each_batch: bool = False,
) -> DataFrame:
    """Merge each batch, after ``prepare``, into the keyed table and publish ``derive`` of it.

    Runs until the available input is processed and returns the published
    table; without ``derive`` that is the keyed table itself.  With
    ``each_batch`` the derived table is published after every batch.
    """
    spark = stream.sparkSession
    table_dir = f"{work_dir}/versions"
    out_dir = f"{work_dir}/published"

    def publish(session: SparkSession) -> None:
        """Publish the table's latest version unless that was done before."""
        table, published = last_commit(session, table_dir), last_commit(session, out_dir)
        if table is not None and (published is None or published[0] < table[0]):
            _publish(derive(read_current(session, table_dir, combine)), out_dir, table[0])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        upsert_version(batch.sparkSession, rows, table_dir, batch_id + 1, combine)
        if derive is not None and each_batch:
            publish(batch.sparkSession)

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{work_dir}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if derive is None:
        current = read_current(spark, table_dir, combine)
        if current is None:
            raise RuntimeError(f"no input has arrived yet for {work_dir}")
        return current
    publish(spark)
    return read_published(spark, out_dir)


LATEST_REPORT = latest_by("report_id", "exported_at")
LATEST_RESPONSE = latest_by("response_id", "started_at")


def stipend_stream_merge(
    spark: SparkSession, source_dir: str, work_dir: str, max_files: Optional[int] = None
) -> DataFrame:
    """Current reports kept up to date from a stream of export rows."""
    return run_upsert_pipeline(read_stream(spark, source_dir, "stipend_reports", max_files), work_dir, LATEST_REPORT)


def stipend_stream_rejects(
    spark: SparkSession, source_dir: str, work_dir: str, max_files: Optional[int] = None
) -> DataFrame:
    """Quarantine table of current reports that fail the cleaning filters.

    The keyed table holds each report's check only, so a later edit that passes
    takes the report out of quarantine.
    """
    stream = read_stream(spark, source_dir, "stipend_reports", max_files)
    rejected = lambda table: table.filter(F.col("reason").isNotNull()).drop("exported_at")
    check = lambda batch: stipends.first_failures(batch, "exported_at")
    return run_upsert_pipeline(stream, work_dir, LATEST_REPORT, rejected, check)


def stipend_stream_university_means(
    spark: SparkSession, source_dir: str, work_dir: str, max_files: Optional[int] = None
) -> DataFrame:
    """Mean living-wage ratio per university over the current reports, after each batch."""
    stream = read_stream(spark, source_dir, "stipend_reports", max_files)
    means = lambda table: stipends.living_wage_by_university(stipends.stipends_clean(table))
    return run_upsert_pipeline(stream, work_dir, LATEST_REPORT, means, each_batch=True)


def snapshot_changes_stream(
    spark: SparkSession, source_dir: str, work_dir: str, max_files: Optional[int] = None
) -> DataFrame:
    """Per-snapshot new, edited and repeated counts from a stream of export rows.

    Batches are reduced to row counts per (report, snapshot), which add up in
    the keyed table, so a report is new in the snapshot holding its least
    snapshot time whatever the arrival order.
    """
    stream = read_stream(spark, source_dir, "stipend_reports", max_files)
    add_up = lambda rows: rows.groupBy("report_id", "exported_at").agg(F.sum("rows").cast("long").alias("rows"))
    count = lambda batch: batch.groupBy("report_id", "exported_at").agg(F.count(F.lit(1)).alias("rows"))
    changes = lambda table: snapshot_changes(table, "report_id", "exported_at", weight="rows")
    return run_upsert_pipeline(stream, work_dir, add_up, changes, count)


def _survey_pipeline(
    spark: SparkSession, source_dir: str, work_dir: str, max_files: Optional[int], tail: Derive
) -> DataFrame:
    """Keep responses current and publish ``tail`` of the corrected survey.

    Corrections may arrive after the last response, so the result is published
    again at the end of a run whenever they differ from those it was made with.
    """
    out_dir = f"{work_dir}/corrected"

    def publish(table: DataFrame) -> None:
        corrections = spark.read.parquet(table_path(source_dir, "answer_corrections"))
        mark, n = corrections.select(F.bit_xor(F.xxhash64(*corrections.columns)), F.count(F.lit(1))).first()
        last = last_commit(spark, out_dir)
        through = ((mark or 0) + 31 * n + 961 * table.count()) % (1 << 62)
        if last is None or last[1] != through:
            version = 1 if last is None else last[0] + 1
            _publish(tail(survey.clean_survey(table, corrections)), out_dir, version, through)

    stream = read_stream(spark, source_dir, "survey_responses", max_files)
    publish(run_upsert_pipeline(stream, work_dir, LATEST_RESPONSE, prepare=survey.distinct_responses))
    return read_published(spark, out_dir)


def survey_stream_clean(
    spark: SparkSession, source_dir: str, work_dir: str, max_files: Optional[int] = None
) -> DataFrame:
    """The typed survey table, kept current as responses and corrections arrive."""
    return _survey_pipeline(spark, source_dir, work_dir, max_files, survey.survey_clean_table)


def rent_by_cohort_stream(
    spark: SparkSession, source_dir: str, work_dir: str, max_files: Optional[int] = None
) -> DataFrame:
    """Cohort rent summary, kept current as responses and corrections arrive."""
    return _survey_pipeline(spark, source_dir, work_dir, max_files, survey.rent_by_cohort)


def survey_daily_counts_stream(
    spark: SparkSession, source_dir: str, work_dir: str, max_files: Optional[int] = None
) -> DataFrame:
    """Per-day started, finished and consented counts with late responses folded in.

    Days are UTC dates of ``started_at``.  The keyed table holds what is counted
    of each response, so one that arrives late, in any order, updates its own
    day, and a repeated row counts once.
    """
    stream = read_stream(spark, source_dir, "survey_responses", max_files)
    counted = lambda batch: survey.distinct_responses(batch.select("response_id", "started_at", "submitted_at", "consent"))
    return run_upsert_pipeline(stream, work_dir, LATEST_RESPONSE, survey.survey_daily_counts, counted)
