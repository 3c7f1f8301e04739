"""Faults in conversations, and their repair at the least cost.

Whole texts are moved only to write the repaired turns.  To find the edits, each turn
is reduced to a letter, and a conversation's letters stream through one task in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerstats.llm.inputs import slices
from peerstats.llm.shortest_paths import DELETE, FOLLOWING, INSERT, KEEP, MUST_GO, START, SYSTEM, USER, cheapest_edits

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
#: A turn's first fault, by number.
FAULTS = ("none", "blank", "duplicate", "truncated")
#: Initials of neighbouring turns that the format allows.
LEGAL_PAIRS = {"su", "ua", "au"}

_AUDIT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_AUDIT_COLUMNS = pa.schema([("conv_id", pa.int64())] + [(c, pa.int64()) for c in "gaps blank duplicate truncated illegal cost".split()] + [("audit", pa.string())])
_TURNS = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns with an id, and a ``code`` that only equal roles and texts share."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    code = F.unhex(F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text).cast("binary")))
    return turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), code.alias("code"), text.alias("text")
    )


def first_fault(text: Column, times_seen: Column) -> Column:
    """The number of a turn's first fault among FAULTS; ``times_seen`` counts equal turns up to this one."""
    shown = F.rtrim(text, F.lit(WHITE_SPACE))
    return (
        F.when(shown == "", 1).when(times_seen > 1, 2).when(~F.right(shown, F.lit(1)).isin(*SENTENCE_ENDS), 3).otherwise(0)
    )


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation in ``turns`` (``conv_id, turn, role, text``): its faults and cheapest repair.

    Columns: gaps (turn numbers missing between the least and the greatest), blank,
    duplicate and truncated (turns by their first fault: nothing but white space; role
    and text seen earlier; no ``.``, ``!`` or ``?`` at the end), illegal (neighbours
    whose roles the format doesn't allow), cost, and audit (the edits' letters in
    order: keep, rerole, delete, insert).

    Turns go by ``turn``, null first; equal ones by role, then in a fixed order.  A
    null role or text is empty.  Turns without a conversation id take no part.
    """
    rows = _ordered(turns)
    seen = F.row_number().over(Window.partitionBy("conv_id", "code").orderBy("turn"))
    initial = F.left("role", F.lit(1))
    letters = rows.select(
        "conv_id", "turn", "role", "code", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("letter"),
        first_fault(F.col("text"), F.lit(1)).alias("own_fault"),
    ).withColumn("fault", F.when((seen > 1) & (F.col("own_fault") != 1), 2).otherwise(F.col("own_fault")))
    ordered = letters.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "code")

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, conversation = None, None
        for batch in batches:
            done = []
            for conv_id, turn, letter, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if conversation is None or conv_id != held:
                    if conversation:
                        done.append((held, *conversation.result()))
                    held, conversation = conv_id, _Conversation()
                conversation.add(turn, letter, fault)
            if done:
                yield _batch(done, _AUDIT_COLUMNS)
        if conversation:
            yield _batch([(held, *conversation.result())], _AUDIT_COLUMNS)

    return ordered.select("conv_id", "turn", "letter", "fault").mapInArrow(audit, _AUDIT)


class _Conversation:
    """Counts of a conversation whose turns arrive in order."""

    def __init__(self) -> None:
        self.first = self.last = self.before = None
        self.n_numbers = self.illegal = 0
        self.faults = [0] * len(FAULTS)
        self.turns = bytearray()

    def add(self, turn: int | None, letter: str, fault: int) -> None:
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.n_numbers += turn != self.last
            self.last = turn
        if self.before:
            self.illegal += self.before + letter not in LEGAL_PAIRS
        self.before = letter
        self.faults[fault] += 1
        self.turns += (MUST_GO if fault in (1, 2) else letter.upper() if fault == 3 else letter).encode()

    def result(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.n_numbers
        return gaps, *self.faults[1:], self.illegal, *cheapest_edits(self.turns.decode())


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``(conv_id, position, role, text)``: the turns after the edits of ``audit_conversations``, positions from 0.

    Texts stay as they are; inserted turns have an empty one.  A conversation's
    edits reach its task ahead of the turns, which then stream by.
    """
    nothing = lambda kind: F.lit(None).cast(kind)
    edits = audits.select(
        "conv_id", F.lit(0).alias("part"), nothing("long").alias("turn"), nothing("string").alias("role"), nothing("binary").alias("code"),
        F.col("audit").alias("text"),
    )
    both = edits.unionByName(_ordered(turns).withColumn("part", F.lit(1)))
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "code")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edited = None
        for batch in slices(batches, 2000):
            out = []
            for conv_id, part, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if part == 0:
                    out += edited.rest() if edited else []
                    edited = _Edited(conv_id, text)
                else:
                    out += edited.turn(role, text)
            if out:
                yield _batch(out, _TURNS)
        if edited and (out := edited.rest()):
            yield _batch(out, _TURNS)

    return ordered.select("conv_id", "part", "role", "text").mapInArrow(repair, "conv_id long, position long, role string, text string")


class _Edited:
    """Applies a conversation's edits to its turns as they arrive."""

    def __init__(self, conv_id: int, edits: str):
        self.conv_id, self.edits = conv_id, edits
        self.at = self.position = 0
        self.state = START

    def _add(self, role: str | None, text: str) -> tuple:
        """The next turn, with the role that the format expects unless it keeps its own."""
        kept_system = self.state == START and role is not None and role.startswith("s")
        self.state = SYSTEM if kept_system else FOLLOWING[self.state]
        self.position += 1
        return self.conv_id, self.position - 1, role if role is not None else "user" if self.state == USER else "assistant", text

    def rest(self) -> list[tuple]:
        """The turns inserted before the next given one."""
        out = []
        while self.edits[self.at : self.at + 1] == INSERT:
            out.append(self._add(None, ""))
            self.at += 1
        return out

    def turn(self, role: str, text: str) -> list[tuple]:
        """What becomes of the next given turn, after what is inserted before it."""
        out = self.rest()
        edit = self.edits[self.at]
        self.at += 1
        return out if edit == DELETE else [*out, self._add(role if edit == KEEP else None, text)]
