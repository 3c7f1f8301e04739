"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "stipend_reports",
    "survey_responses",
    "answer_corrections",
    "school_fees",
    "stipend_classes",
    "living_wages",
    "response_schools",
    "universities",
)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t + '.parquet')}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("t", v.astimezone(dt.timezone.utc).isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(f"{float(v):.9g}"))
    return ("v", v)


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def compare_rows(spark_rows: list[tuple], duck_rows: list[tuple], rel_tol: float = 1e-7) -> str | None:
    """Return None when equal as multisets (floats to ~9 significant digits), else a message."""
    if len(spark_rows) != len(duck_rows):
        return f"row count {len(spark_rows)} != {len(duck_rows)}"
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    for ra, rb in zip(a, b):
        if ra != rb:
            for xa, xb in zip(ra, rb):
                if xa == xb:
                    continue
                if xa[0] == "f" and xb[0] == "f" and math.isclose(xa[1], xb[1], rel_tol=rel_tol, abs_tol=1e-12):
                    continue
                return f"first differing row:\n spark  {ra}\n duckdb {rb}"
    return None


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
