"""Token ids of a corpus in word-aligned binary files, in ascending document order.

A file holds blocks of consecutive documents.  A block's ids are packed into
64-bit words: the four highest bits of a word select how many ids it holds and
how wide they are, so small ids take less room.  A selector of 0 is an escape:
the whole next word is one value too large for a packed word.  The number of
words per selector is known before any id is read, so whole blocks are decoded
with a few array operations, and the document lengths kept beside the words
give each document's place in its block.

The blocks are rows of Parquet files that Spark writes and commits, so a lost
executor leaves no half-written file and any store Spark reaches will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peerstats.llm.inputs import slices
from peerstats.llm.tokens import byte_encoder, load_vocabulary
from peerstats.sources.tables import run_dir

#: Values per word for each selector from 1 on; their width is 60 bits divided by their number.
PER_WORD = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
BLOCK_IDS = 1 << 16
_LIMITS = np.array([1 << b for b in range(64)], dtype=np.uint64)
#: Bits that small values take, which is much faster to look up than to search for.
_SMALL_WIDTHS = np.searchsorted(_LIMITS, np.arange(1 << 16, dtype=np.uint64), side="right").astype(np.uint8)
_BLOCK = pa.schema(
    [("part", pa.int64()), ("start", pa.int64()), ("n_ids", pa.int64())]
    + [("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("words", pa.binary())]
)
_BLOCK_COLUMNS = "part long, start long, n_ids long, doc_ids array<long>, lengths array<long>, words binary"


def pack_words(values: np.ndarray) -> np.ndarray:
    """``values`` (unsigned 64-bit) as packed words, as many values per word as fit."""
    values = np.ascontiguousarray(values, dtype=np.uint64)
    n = len(values)
    if not n:
        return np.zeros(0, dtype=np.uint64)
    if values.max() < len(_SMALL_WIDTHS):
        widths = _SMALL_WIDTHS[values]
    else:
        widths = np.searchsorted(_LIMITS, values, side="right").astype(np.uint8)
    selector = np.where(widths > 60, 0, 1).astype(np.uint8)
    widest, span = widths, 1
    for s, count in enumerate(PER_WORD[1:], start=2):
        if count > n:
            break
        while span < count:
            step = min(span, count - span)
            widest = np.maximum(widest[: len(widest) - step], widest[step:])
            span += step
        fits = widest <= 60 // count
        if not fits.any() and count > 3:
            break
        np.maximum(selector[: len(fits)], fits.view(np.uint8) * np.uint8(s), out=selector[: len(fits)])
    # Where the next word starts, then the 2nd, 4th and 8th from there, so that only every 8th is walked to one by one.
    hops = [np.append(np.minimum(np.arange(n) + np.array((1, *PER_WORD))[selector], n), n)]
    for _ in range(3):
        hops.append(hops[-1][hops[-1]])
    at, starts, far = 0, [], memoryview(hops.pop())
    while at < n:
        starts.append(at)
        at = far[at]
    starts = np.array(starts)
    for hop in reversed(hops):
        starts = np.stack((starts, hop[starts]), axis=1).ravel()
    starts = starts[starts < n]
    kinds = selector[starts].astype(np.int64)
    places = np.arange(len(starts)) + np.cumsum(kinds == 0) - (kinds == 0)
    words = np.zeros(len(starts) + int((kinds == 0).sum()), dtype=np.uint64)
    words[places[kinds == 0] + 1] = values[starts[kinds == 0]]
    for s, count in enumerate(PER_WORD, start=1):
        own = kinds == s
        if own.any():
            first, packed = starts[own], np.full(int(own.sum()), s << 60, dtype=np.uint64)
            for i in range(count):
                packed |= values[first + i] << np.uint64(i * (60 // count))
            words[places[own]] = packed
    return words


def unpack_words(words: np.ndarray) -> np.ndarray:
    """The values that ``pack_words`` packed."""
    words = np.ascontiguousarray(words, dtype=np.uint64)
    kinds = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), dtype=bool)
    for at in np.flatnonzero(kinds == 0).tolist():  # a raw word may itself look like an escape
        if not raw[at]:
            raw[at + 1] = True
    escaped = np.flatnonzero(raw)
    kinds[escaped] = 0
    counts = np.array((0, *PER_WORD))[kinds]
    counts[escaped] = 1
    places = np.cumsum(counts) - counts
    values = np.zeros(int(counts.sum()), dtype=np.uint64)
    values[places[escaped]] = words[escaped]
    for s, count in enumerate(PER_WORD, start=1):
        own = np.flatnonzero((kinds == s) & ~raw)
        if len(own):
            mask = np.uint64((1 << 60 // count) - 1)
            for i in range(count):
                values[places[own] + i] = words[own] >> np.uint64(i * (60 // count)) & mask
    return values


def write_token_files(documents: DataFrame, path: str, vocabulary_path: str, end_id: int = 2) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, by ascending ``doc_id``.

    Rows with a null id come first.  Rows with equal ids stand together, in the
    order of a hash of their texts.  A null text is empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_path))
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(shared.value)
        part, start = TaskContext.get().partitionId(), 0
        doc_ids, texts, held = [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), dtype="<u4").astype(np.uint64)
            lengths = [len(x) // 4 for x in texts]
            row = [part], [start], [held], [doc_ids], [lengths], [pack_words(ids).astype("<u8").tobytes()]
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, _BLOCK)], schema=_BLOCK)

        for batch in slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                doc_ids.append(doc_id)
                texts.append(encoder.encode(text or "") + end)
                held += len(texts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield block()
                    doc_ids, texts, start, held = [], [], start + held, 0
        if texts:
            yield block()

    ordered = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )
    ordered.select("doc_id", "text").mapInArrow(encode, _BLOCK_COLUMNS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, from the files' own ids.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    unsigned crc32 of its ids as little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in slices(batches, rows=1):
            part, start, n_ids, doc_ids, lengths, words = (c[0].as_py() for c in block.columns)
            ids = unpack_words(np.frombuffer(words, dtype="<u8")).astype("<u4").tobytes()
            ends = np.cumsum(lengths)
            starts = ends - lengths
            crcs = [zlib.crc32(memoryview(ids)[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
            columns = [[part] * len(doc_ids), doc_ids, starts + start, lengths, crcs]
            names = ["part", "doc_id", "within", "n_tokens", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    blocks = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    documents = blocks.mapInArrow(decode, "part long, doc_id long, within long, n_tokens long, ids_crc32 long")
    return documents.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_file_index(documents: DataFrame, vocabulary_path: str, end_id: int = 2) -> DataFrame:
    """Write ``documents`` to a fresh set of token files and return what the files hold."""
    path = run_dir(documents.sparkSession, "token-files")
    write_token_files(documents, path, vocabulary_path, end_id)
    return read_token_files(documents.sparkSession, path)
