"""CSV layouts of the raw exports, read with declared schemas.

The readers declare every column instead of inferring types, check the
header against the declaration (``enforceSchema`` off, so a file whose
header lacks a declared column fails), treat ``NA`` and empty unquoted
fields as missing, trim unquoted fields, and accept quoted fields that hold
commas, doubled quotes and line breaks.  ``multiLine`` makes a file one
split, so exports should come as many part files; it can be turned off for
files known to have no embedded line breaks.  Files written here hold at most
``FILE_ROWS`` rows, so no task has to read more than that at once.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows per written file: some 20 MB of stipend reports.
FILE_ROWS = 100_000

# Peer fee list: header as in the source file.
PEER_FEES_SCHEMA = T.StructType(
    [
        T.StructField("School", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("semester_fee", T.DoubleType()),
        T.StructField("waiver", T.StringType()),
    ]
)

# Stipend export: the site's spaced headers and the table's column names.
STIPEND_EXPORT_HEADERS: tuple[tuple[str, str, T.DataType], ...] = (
    ("report_id", "report_id", T.LongType()),
    ("University", "university", T.StringType()),
    ("Department", "department", T.StringType()),
    ("Overall Pay", "overall_pay", T.StringType()),
    ("LW Ratio", "lw_ratio", T.StringType()),
    ("Academic Year", "academic_year", T.StringType()),
    ("Program Year", "program_year", T.StringType()),
    ("12 M Gross Pay", "gross_pay_12m", T.StringType()),
    ("9 M Gross Pay", "gross_pay_9m", T.StringType()),
    ("3 M Gross Pay", "gross_pay_3m", T.StringType()),
    ("Fees", "fees", T.StringType()),
    ("Comments", "comments", T.StringType()),
    ("submitted_at", "submitted_at", T.TimestampType()),
    ("exported_at", "exported_at", T.TimestampType()),
)
STIPEND_EXPORT_SCHEMA = T.StructType([T.StructField(h, t) for h, _, t in STIPEND_EXPORT_HEADERS])
STIPEND_EXPORT_RENAMES = {h: n for h, n, _ in STIPEND_EXPORT_HEADERS if h != n}

# ISO 8601 with microseconds and an offset, e.g. 2020-12-02T00:00:00.000000Z.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    multi_line: bool = True,
    null_value: str = "NA",
    timestamp_format: str = TIMESTAMP_FORMAT,
) -> DataFrame:
    """Read CSV files with a header, checked against the declared ``schema``."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("timestampFormat", timestamp_format)
        .csv(path)
    )


def rename_checked(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns, failing when a column to rename is missing.

    ``withColumnsRenamed`` silently ignores unknown names, which would let a
    changed export header through unnoticed.
    """
    missing = [c for c in renames if c not in df.columns]
    if missing:
        raise ValueError(f"columns to rename are missing: {missing}")
    return df.withColumnsRenamed(dict(renames))


def _without_empty_text(df: DataFrame) -> DataFrame:
    """Quoted empty fields read as missing, as unquoted ones do."""
    return df.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) if t == "string" else F.col(f"`{c}`") for c, t in df.dtypes])


def read_peer_fees_csv(spark: SparkSession, path: str) -> DataFrame:
    """The peer fee list: ``school, location, semester_fee, waiver`` (names lower-cased)."""
    df = _without_empty_text(read_csv(spark, path, PEER_FEES_SCHEMA))
    return df.toDF(*[c.lower() for c in df.columns])


def read_stipend_export_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """A stipend export with its spaced headers, renamed to the table's column names."""
    df = _without_empty_text(read_csv(spark, path, STIPEND_EXPORT_SCHEMA, multi_line=multi_line))
    return rename_checked(df, STIPEND_EXPORT_RENAMES)


def write_csv(df: DataFrame, path: str, null_value: str = "NA", timestamp_format: str = TIMESTAMP_FORMAT) -> None:
    """Write ``df`` as CSV part files under ``path``, replacing its earlier content.

    Every part file carries the header; missing values are written as
    ``null_value``; fields holding a comma, quote or line break are quoted
    with quotes doubled; leading and trailing blanks are kept; doubles are
    written in a form that reads back to the same value.
    """
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", FILE_ROWS)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", timestamp_format)
        .csv(path)
    )


def read_csv_back(spark: SparkSession, path: str, schema: T.StructType, null_value: str = "NA") -> DataFrame:
    """Read CSV written by :func:`write_csv`, keeping leading and trailing blanks."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", null_value)
        .csv(path)
    )
