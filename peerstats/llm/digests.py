"""SHA-256 of texts that are joined over many rows, however many there are."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerstats.llm.inputs import slices


def joined_digests(rows: DataFrame, key: str, order: str, text: Column, separator: str) -> DataFrame:
    """``(key, sha256)``: the digest of each key's texts in ``order``, joined by ``separator``.

    The texts of a key stream through one task, which holds one of them at a time.
    A null key has no digest; a null text is empty.
    """
    kind = rows.schema[key].dataType
    parts = rows.filter(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(order).alias("at"), F.coalesce(text, F.lit("")).alias("text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, state = None, None
        for batch in slices(batches, 2000):
            done = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is None or key != held:
                    if state:
                        done.append((held, state.hexdigest()))
                    held, state = key, hashlib.sha256()
                else:
                    state.update(separator.encode())
                state.update(text.encode("utf-8", "surrogatepass"))
            if done:
                yield _digests(done, batch.schema.field(0).type)
        if state:
            yield _digests([(held, state.hexdigest())], batch.schema.field(0).type)

    ordered = parts.repartition("key").sortWithinPartitions("key", "at").select("key", "text")
    return ordered.mapInArrow(digest, f"key {kind.simpleString()}, sha256 string").withColumnRenamed("key", key)


def _digests(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    keys, digests = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(digests, pa.string())], ["key", "sha256"])
