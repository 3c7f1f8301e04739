"""Parquet tables of the report's raw inputs and outputs.

Each raw input is one Parquet dataset named after the table inside a source
folder.  Reads are lazy: Catalyst prunes the columns a plan does not use and
pushes filters into the scan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

STIPEND_REPORTS = "stipend_reports"
SURVEY_RESPONSES = "survey_responses"
ANSWER_CORRECTIONS = "answer_corrections"
SCHOOL_FEES = "school_fees"
STIPEND_CLASSES = "stipend_classes"
LIVING_WAGES = "living_wages"
UNIVERSITIES = "universities"
RESPONSE_SCHOOLS = "response_schools"

# The stipend export's columns, in export order.
STIPEND_COLUMNS = (
    "report_id",
    "university",
    "department",
    "overall_pay",
    "lw_ratio",
    "academic_year",
    "program_year",
    "gross_pay_12m",
    "gross_pay_9m",
    "gross_pay_3m",
    "fees",
    "comments",
    "submitted_at",
    "exported_at",
)

_SURVEY_TEXT = (
    "consent department status stipend_term program_year funding_source housing_type household_size second_job "
    "rent_text utilities_text comments"
)
# Columns and types that the free-text exports must have; amounts are text until a job parses them.
DECLARED = {
    STIPEND_REPORTS: {
        **dict.fromkeys(STIPEND_COLUMNS, "string"),
        "report_id": "bigint",
        "submitted_at": "timestamp",
        "exported_at": "timestamp",
    },
    SURVEY_RESPONSES: {
        **dict.fromkeys(_SURVEY_TEXT.split(), "string"),
        "response_id": "bigint",
        "started_at": "timestamp",
        "submitted_at": "timestamp",
        "progress_pct": "int",
    },
}


# Answers whose place in the export is fixed while their header may be reworded (1-based).
PLACED = {SURVEY_RESPONSES: {12: "rent_text"}}


def named_by_place(table: DataFrame, places: dict[int, str]) -> DataFrame:
    """``table`` with the columns at the given places renamed; others that had one of these names go."""
    if all(table.columns[at - 1 : at] == [name] for at, name in places.items()):
        return table
    if len(table.columns) < max(places):
        raise ValueError(f"the table has no column {max(places)}")
    renamed = [places.get(at, f"{c}, column {at}" if c in places.values() else c) for at, c in enumerate(table.columns, 1)]
    return table.toDF(*renamed).drop(*[c for c in renamed if c not in table.columns and c not in places.values()])


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``source_dir``."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw input table; an export that lacks a declared column or has it in another type fails.

    Columns declared by their place are found there, whatever their header.
    """
    table = named_by_place(spark.read.parquet(table_path(source_dir, name)), PLACED.get(name, {}))
    found = dict(table.dtypes)
    wrong = {c: found.get(c) for c, kind in DECLARED.get(name, {}).items() if found.get(c) != kind}
    if wrong:
        raise ValueError(f"{name} differs from its declared schema: {wrong}")
    return table


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing any earlier output, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from the session (``spark.checkpoint.dir``); executors and the
    Spark driver must all be able to reach it, so a machine-local temporary
    folder is never substituted.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    found = spark.sparkContext.getCheckpointDir()  # a folder of this session alone
    if found:
        return found.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def output_dir(spark: SparkSession, source_dir: str, job: str) -> str:
    """Stable output folder of ``job`` for inputs from ``source_dir``, under the shared folder.

    Re-running a job on the same inputs writes to the same place, replacing
    the earlier output.
    """
    tag = uuid.uuid5(uuid.NAMESPACE_URL, os.path.abspath(source_dir)).hex[:12]
    return f"{shared_dir(spark)}/peerstats/{os.path.basename(source_dir.rstrip('/'))}-{tag}/{job}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of a streaming job."""
    return f"{shared_dir(spark)}/peerstats/runs/{job}-{uuid.uuid4().hex}"
