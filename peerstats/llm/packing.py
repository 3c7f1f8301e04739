"""Packing of tokenized documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut; every other piece goes whole into
one sequence.  Which lengths share a sequence is decided on the histogram of
piece lengths, whose size depends on the sequence length alone.  The
configuration linear program (cover every length's pieces with as few filled
sequences as possible) is solved by multiplicative weights: lengths covered
least weigh most, and a knapsack dynamic program finds the fillings of most
weight.  The solution is rounded to whole sequences, and the few pieces left
over are placed by best fit.

Every piece knows its number among the pieces of its length.  The plan gives
each range of these numbers a range of sequences and a place in them, so
placing the pieces is a look-up in a table of bounded size on each worker.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerstats.llm.inputs import settled, slices
from peerstats.llm.tokens import byte_encoder, load_vocabulary

ROUNDS = 500
#: How much more a length weighs when none of its pieces is covered than when all are, as exponents to try.
STEEPNESS = (0.5, 20.0)
_PIECES = pa.schema(
    [("doc_id", pa.int64())]
    + [(c, pa.int64()) for c in ("piece", "start", "length", "ids_crc32", "part", "nth")]
)
_PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def piece_bounds(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: only the first may be shorter than ``capacity``."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    return [(0, first)] + [(at, capacity) for at in range(first, n_tokens, capacity)]


def knapsack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Most value per total length, and the last piece taken; ``values`` is indexed by piece length."""
    capacity = len(values) - 1
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        gain = values[1 : room + 1] + best[room - 1 :: -1][:room]
        at = int(gain.argmax())
        if gain[at] > best[room - 1]:
            best[room], last[room] = gain[at], at + 1
        else:
            best[room] = best[room - 1]
    return best, last


def _filling(length: int, last: np.ndarray) -> tuple[int, ...]:
    """``length`` with the pieces of most value in the room beside it, longest first."""
    pieces, room = [length], len(last) - 1 - length
    while room > 0:
        if last[room]:
            pieces.append(int(last[room]))
            room -= int(last[room])
        else:
            room -= 1
    return tuple(sorted(pieces, reverse=True))


def fractional_cover(counts: np.ndarray, rounds: int, steepness: float) -> dict[tuple[int, ...], float]:
    """How often to use which filling, nearly least in total, so that every length is covered.

    ``counts`` is indexed by length.  Each round weighs the lengths by how little
    they are covered, finds the filling of most weight around every length that
    is behind the round's share, and uses it until the length has caught up.
    """
    lengths = np.flatnonzero(counts)
    need = counts.astype(float)
    covered = np.zeros(len(counts))
    uses: dict[tuple[int, ...], float] = {}
    for turn in range(1, rounds + 1 if len(lengths) else 1):
        behind = 1 - covered[lengths] / need[lengths]
        values = np.zeros(len(counts))
        values[lengths] = lengths * np.exp(steepness * (behind - behind.max())) * (behind > 0)
        _, last = knapsack(values)
        for length in lengths[::-1].tolist():
            missing = need[length] * turn / rounds - covered[length]
            if missing <= 0:
                continue
            filling = _filling(length, last)
            times = missing / filling.count(length)
            uses[filling] = uses.get(filling, 0.0) + times
            for piece in filling:
                covered[piece] += times
    return uses


def pack_lengths(counts: np.ndarray, rounds: int = ROUNDS) -> list[tuple[int, tuple[int, ...]]]:
    """``(times, pieces)`` that use every piece of the histogram ``counts`` exactly once."""
    plans = [_rounded(counts, fractional_cover(counts, rounds, steepness)) for steepness in STEEPNESS]
    return min(plans, key=lambda plan: sum(times for times, _ in plan))


def _rounded(counts: np.ndarray, uses: dict[tuple[int, ...], float]) -> list[tuple[int, tuple[int, ...]]]:
    """Whole uses of the fillings, the most used first, and single sequences for what they leave."""
    left = counts.astype(np.int64).copy()
    plan: list[tuple[int, tuple[int, ...]]] = []
    for filling, times in sorted(uses.items(), key=lambda x: (-x[1], x[0])):
        pieces, each = np.unique(filling, return_counts=True)
        whole = int(min(np.floor(times), (left[pieces] // each).min()))
        if whole > 0:
            left[pieces] -= whole * each
            plan.append((whole, filling))
    return plan + [(1, tuple(x)) for x in _best_fit(left)]


def _best_fit(left: np.ndarray) -> list[list[int]]:
    """Sequences for the pieces of ``left``, longest first, each into the fullest that has room."""
    capacity = len(left) - 1
    rooms: list[int] = []
    holders: dict[int, list[list[int]]] = {}
    done = []
    for length in np.flatnonzero(left)[::-1].tolist():
        for _ in range(int(left[length])):
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                sequence = holders[room].pop()
                if not holders[room]:
                    rooms.pop(at)
            else:
                room, sequence = capacity, []
                done.append(sequence)
            sequence.append(length)
            if room > length:
                if not holders.get(room - length):
                    insort(rooms, room - length)
                holders.setdefault(room - length, []).append(sequence)
    return done


def placement(plan: list[tuple[int, tuple[int, ...]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of piece numbers: keys ``length << 44 | first number``, first sequence, place in it."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for times, pieces in plan:
        offset = 0
        for length in pieces:
            first = used.get(length, 0)
            rows.append((length << 44 | first, sequence, offset))
            used[length] = first + times
            offset += length
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2]


def tokenized_pieces(documents: DataFrame, vocabulary_path: str, end_id: int, capacity: int) -> DataFrame:
    """Each document's pieces, numbered within their task and length."""
    shared = documents.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_path))
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(shared.value)
        part = TaskContext.get().partitionId()
        numbers = [0] * (capacity + 1)
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = memoryview(encoder.encode(text or "") + end)
                for piece, (start, length) in enumerate(piece_bounds(len(ids) // 4, capacity)):
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    rows.append((doc_id, piece, start, length, crc, part, numbers[length]))
                    numbers[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=_PIECES)

    columns = "doc_id long, piece long, start long, length long, ids_crc32 long, part long, nth long"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, columns)


def pack_documents(documents: DataFrame, vocabulary_path: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """One row per piece: where it stands in its document and in which sequence, at which offset.

    A document is the ids of its whole text, without added special tokens, then
    ``end_id``.  Columns: doc_id, piece (from 0), start (the document's ids
    before it), length, ids_crc32 (of the ids as little-endian unsigned 32-bit
    integers), sequence_id and offset.  A null text is empty, so its document is
    the end id alone; rows with equal or null ids are packed like any other.
    """
    pieces = settled(tokenized_pieces(documents, vocabulary_path, end_id, capacity), "token-pieces")
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    shared = documents.sparkSession.sparkContext.broadcast(placement(pack_lengths(histogram)))

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["part", "length"]).withColumn("number", F.col("before") + F.col("nth"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sequences, offsets = shared.value
        for batch in batches:
            *kept, number = batch.columns
            number, length = np.asarray(number), np.asarray(kept[3])
            at = np.searchsorted(keys, length << 44 | number, side="right") - 1
            sequence = sequences[at] + number - (keys[at] & ((1 << 44) - 1))
            kept[1] = kept[1].cast(pa.int32())
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offsets[at])], names)

    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number").mapInArrow(place, _PLACED)
