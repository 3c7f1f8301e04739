"""Streaming pipelines: split input, stop and restart, and match the batch jobs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from peerstats import jobs
from peerstats.streaming import merge, pipelines
from tests.compare import compare_rows, spark_rows

CHUNKS = 4


def _write_chunks(spark, source, target, table, chunks):
    """Copy ``table`` into ``target`` as one part file per chunk of file order."""
    df = spark.read.parquet(os.path.join(source, f"{table}.parquet")).coalesce(1)
    df = df.withColumn("__pos", F.monotonically_increasing_id())
    n = df.count()
    bounds = [round(i * n / CHUNKS) for i in range(CHUNKS + 1)]
    out = os.path.join(target, f"{table}.parquet")
    for i in chunks:
        part = df.filter((F.col("__pos") >= bounds[i]) & (F.col("__pos") < bounds[i + 1])).drop("__pos")
        part.coalesce(1).write.mode("append").parquet(out)


CASES = [
    ("stipend_stream_merge", "stipend_reports", jobs.stipend_export_merge),
    ("stipend_stream_rejects", "stipend_reports", jobs.stipend_rejects),
    ("stipend_stream_university_means", "stipend_reports", jobs.living_wage_by_university),
    ("snapshot_changes_stream", "stipend_reports", jobs.snapshot_changes),
    ("survey_stream_clean", "survey_responses", jobs.survey_clean),
    ("rent_by_cohort_stream", "survey_responses", jobs.rent_by_cohort),
    ("survey_daily_counts_stream", "survey_responses", jobs.survey_daily_counts),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,table,batch_job", CASES, ids=[c[0] for c in CASES])
def test_stream_restart_matches_batch(spark, data_root, name, table, batch_job, folder):
    source = os.path.join(data_root, folder)
    work = tempfile.mkdtemp(prefix=f"stream-{name}-")
    src = os.path.join(work, "src")
    if table == "survey_responses":
        spark.read.parquet(os.path.join(source, "answer_corrections.parquet")).write.parquet(
            os.path.join(src, "answer_corrections.parquet")
        )
    run = getattr(pipelines, name)
    _write_chunks(spark, source, src, table, [0, 1])
    run(spark, src, os.path.join(work, "job"), max_files=1)
    # The job stops here; more export files arrive, and it is started again.
    _write_chunks(spark, source, src, table, [2, 3])
    result = run(spark, src, os.path.join(work, "job"), max_files=1)
    expected = batch_job(spark, source)
    assert sorted(result.columns) == sorted(expected.columns)
    problem = compare_rows(spark_rows(result.select(*expected.columns)), spark_rows(expected))
    assert problem is None, problem
    # Replaying with nothing new changes nothing.
    again = run(spark, src, os.path.join(work, "job"), max_files=2)
    assert compare_rows(spark_rows(again.select(*expected.columns)), spark_rows(expected)) is None


def test_corrections_after_the_last_response_are_applied(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    src = os.path.join(tempfile.mkdtemp(prefix="stream-late-"), "src")
    work = os.path.join(os.path.dirname(src), "job")
    corrections = spark.read.parquet(os.path.join(source, "answer_corrections.parquet"))
    cut = corrections.select(F.percentile_approx("corrected_at", 0.5)).first()[0]
    target = os.path.join(src, "answer_corrections.parquet")
    corrections.filter(F.col("corrected_at") <= cut).write.parquet(target)
    _write_chunks(spark, source, src, "survey_responses", range(CHUNKS))
    before = pipelines.survey_stream_clean(spark, src, work).filter("corrected").count()
    corrections.filter(F.col("corrected_at") > cut).write.mode("append").parquet(target)
    after = pipelines.survey_stream_clean(spark, src, work)
    assert after.filter("corrected").count() > before
    assert compare_rows(spark_rows(after), spark_rows(jobs.survey_clean(spark, source))) is None


def test_registered_streams_resume_from_their_own_checkpoint(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    first = jobs.stipend_stream_merge(spark, source).inputFiles()
    assert jobs.stipend_stream_merge(spark, source).inputFiles() == first


def test_a_small_batch_leaves_the_large_folder_alone(spark, tmp_path):
    combine = merge.latest_by("id", "at")
    table = str(tmp_path / "table")
    for version, ids in enumerate([range(1000), range(5), range(3), range(2000, 2002)], start=1):
        rows = spark.createDataFrame([(i, version) for i in ids], "id long, at long")
        merge.upsert_version(spark, rows, table, version, combine)
        merge.upsert_version(spark, rows, table, version, combine)  # a retry changes nothing
    sizes = {v: merge.read_version(spark, table, v).count() for v in (1, 2, 3, 4)}
    assert sizes == {1: 1000, 2: 5, 3: 3, 4: 2}
    merge.upsert_version(spark, spark.createDataFrame([(7, 5), (8, 5)], "id long, at long"), table, 5, combine)
    assert merge.read_version(spark, table, 5).count() == 9  # versions 2 to 4 are small enough to join it
    current = {r["id"]: r["at"] for r in merge.read_current(spark, table, combine).collect()}
    expected = dict.fromkeys(range(1000), 1) | dict.fromkeys(range(5), 2) | dict.fromkeys(range(3), 3)
    assert current == expected | {2000: 4, 2001: 4, 7: 5, 8: 5}
