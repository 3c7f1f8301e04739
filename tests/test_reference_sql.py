"""Every query with reference SQL returns the same rows as DuckDB on the same tables."""

import os

import pytest

from peerstats import jobs
from peerstats.plans.reference_sql import reference_sql
from tests.compare import compare_rows, duckdb_rows, spark_rows

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, data_root, folder, name):
    source = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, source)
    columns, expected = duckdb_rows(source, reference_sql()[name])
    assert df.columns == columns
    problem = compare_rows(spark_rows(df), expected)
    assert problem is None, problem
