"""Small helpers that the operators of this package share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerstats.sources.tables import run_dir, write_table

#: Rows turned into Python objects at once, so that a batch of long texts stays small in memory.
SLICE_ROWS = 200


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def values(column: pa.Array, rows: int = SLICE_ROWS) -> Iterator:
    """The column's values as Python objects, made for at most ``rows`` at once."""
    for at in range(0, len(column), rows):
        yield from column.slice(at, rows).to_pylist()


def id_remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id's decimal text modulo ``parts``; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder under the shared folder, and read back.

    Plans that use a costly result more than once read the files instead of
    computing it again, also after an executor is lost.
    """
    return write_table(df, run_dir(df.sparkSession, name))
