"""The full refresh writes the same tables as the individual jobs."""

import os

from peerstats import jobs
from tests.compare import compare_rows, spark_rows

SAME_AS_JOB = [
    "stipends_clean",
    "stipend_rejects",
    "living_wage_by_university",
    "living_wage_benchmark",
    "lw_ratio_profile",
    "department_lw_summary",
    "fees_clean",
    "fees_by_university",
    "fee_profile",
    "fee_vs_living_wage",
    "peer_fee_benchmark",
    "institution_living_wage_ratios",
    "survey_clean",
    "rent_by_cohort",
    "rent_burden",
    "rent_burden_vs_threshold",
    "rent_distribution",
]


def test_refresh_tables_equal_jobs(spark, data_root):
    source = os.path.join(data_root, "odd")
    listing = {r["table"]: (r["path"], r["n_rows"]) for r in jobs.report_refresh(spark, source, concurrency=3).collect()}
    assert set(SAME_AS_JOB) | {"current_reports"} == set(listing)
    for name in SAME_AS_JOB:
        path, n_rows = listing[name]
        expected = getattr(jobs, name)(spark, source)
        written = spark.read.parquet(path).select(*expected.columns)
        assert written.count() == n_rows
        problem = compare_rows(spark_rows(written), spark_rows(expected))
        assert problem is None, f"{name}: {problem}"
