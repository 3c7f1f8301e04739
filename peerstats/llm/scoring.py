"""Language-model scores of whole texts, beside those of plain word frequencies.

The context-mixing model of ``mixing`` counts every occurrence in the training
texts, learns its weights from all of them, and scores each text from its first byte
to its last, so the order of the words matters.  The tasks that count and learn have
tables of their own, which are added up in levels, so that no task adds up more than
a fixed number; the size of the tables follows the number of different words.

For the word frequencies, a document's score is the sum over its words.  The most
frequent words' values are broadcast as a table of fixed size; only a document's
other words are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerstats.llm import mixing
from peerstats.llm.inputs import settled, slices

#: Different words that a task counts before it passes its counts on.
HELD_WORDS = 300_000
MAX_BROADCAST_WORDS = 200_000
#: The least number of tasks that count bits, the training words per further task, and slots per row of their tables.
COUNTING_TASKS = 12
TASK_TOKENS = 20_000_000
SLOTS = 1 << 15
#: Tables that one task adds up.
ADDED_TABLES = 64
#: Weights are learned from so many words at once, or from this share of a small corpus, against the counts of all others.
PART_TOKENS = 2_500_000
PARTS = 12
#: Runs of bytes from several batches that are held before equal ones are put together.
HELD_RUNS = 1 << 19
#: Texts coded at once; the more there are, the more runs of bytes they share.
CODED_ROWS = 400


def tokens(text: str | None) -> list[bytes]:
    """The text's words with A-Z lower-cased, then the end, which is the empty word."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), b""]


def coded(words: list[bytes]) -> bytes:
    """The text as the model reads it: each of its ``tokens`` followed by a blank."""
    return b" ".join(words) + b" "


def split_words(texts: list[bytes]) -> pa.Array:
    """The ``tokens`` of each ``coded`` text, as a list per text."""
    return pc.split_pattern(pa.array([x[:-1] for x in texts], pa.binary()), pattern=" ")


def count_words(documents: DataFrame, is_training: Column) -> DataFrame:
    """``(word, n)``: every word of ``documents`` with its number in the training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in slices(batches, CODED_ROWS):
            training = batch.column(1).fill_null(False)
            for rows, taught in (training, True), (pc.invert(training), False):
                texts = [coded(tokens(x)) for x in batch.column(0).filter(rows).to_pylist()]
                words, n = split_words(texts).flatten().value_counts().flatten()
                held.append(pa.table({"word": words, "n": n if taught else pa.repeat(pa.scalar(0, pa.int64()), len(n))}))
            if sum(map(len, held)) >= 3 * HELD_WORDS:
                held = [added_up(held)]
                if len(held[0]) >= HELD_WORDS:
                    yield from held.pop().to_batches()
        if held:
            yield from added_up(held).to_batches()

    def added_up(held: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(held).group_by("word", use_threads=False).aggregate([("n", "sum")]).rename_columns(["word", "n"])

    counted = documents.select("text", is_training.alias("training")).mapInArrow(count, "word binary, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


_PART = "task long, table long, at long, sums binary"


def _part(table: int, at: int, sums: np.ndarray) -> pa.RecordBatch:
    row = [TaskContext.get().partitionId()], [table], [at], [sums.astype(np.float32).tobytes()]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in row], ["task", "table", "at", "sums"])


def _added_up(parts: DataFrame, tasks: int) -> DataFrame:
    """The sums of all tasks per table and place, a fixed number of tasks at a time."""

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        both = sum(np.frombuffer(x, dtype=np.float32).astype(float) for x in rows["sums"])
        return rows.iloc[:1].assign(sums=[both.astype(np.float32).tobytes()])

    while True:
        level = parts.withColumn("task", F.floor(F.col("task") / ADDED_TABLES))
        parts, tasks = level.groupBy("table", "at", "task").applyInPandas(total, _PART), -(-tasks // ADDED_TABLES)
        if tasks <= 1:
            return parts


def _distinct_runs(batches: Iterator[pa.RecordBatch], part_tokens: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The different runs of bytes in the texts of each ``part_tokens`` words, and how often they occur."""
    held, texts, n_bytes, n = [], [], 0, 0
    for batch in slices(batches, CODED_ROWS):
        for words in map(tokens, batch.column(0).to_pylist()):
            texts.append(coded(words))
            n_bytes += len(texts[-1])
            n += len(words)
        if n_bytes >= mixing.SORTED_RUNS or n >= part_tokens:
            held.append(mixing.distinct_runs(texts))
            texts, n_bytes = [], 0
        if held and sum(len(runs) for runs, _ in held[1:]) >= max(HELD_RUNS, len(held[0][0])):
            held = [mixing.merged_runs(held)]
        if n >= part_tokens:
            part, held, n = mixing.merged_runs(held), [], 0
            yield part
            del part
    if texts:
        held.append(mixing.distinct_runs(texts))
    if held:
        yield mixing.merged_runs(held)


def fit_model(training: DataFrame, n_words: int, n_tokens: int) -> mixing.Model:
    """The model learned from the column ``text`` of ``training``, which has ``n_tokens`` with ``n_words`` different ones."""
    sizes = mixing.table_bits(n_words)
    tasks = max(COUNTING_TASKS, n_tokens // TASK_TOKENS)
    part_tokens = min(PART_TOKENS, n_tokens // PARTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = mixing.empty_counts(sizes)
        for runs, times in _distinct_runs(batches, part_tokens):
            mixing.add_counts(counts, runs, times)
        for table, both in enumerate(counts):
            for at in range(0, len(both), SLOTS):
                if both[at : at + SLOTS].any():
                    yield _part(table, at, both[at : at + SLOTS])

    texts = training.select("text").coalesce(tasks)
    counts = mixing.empty_counts(sizes, np.float32)
    for row in _added_up(texts.mapInArrow(count, _PART), tasks).toLocalIterator():
        both = np.frombuffer(row["sums"], dtype=np.float32).reshape(-1, 2)
        counts[row["table"]][row["at"] : row["at"] + len(both)] = both

    shared = training.sparkSession.sparkContext.broadcast(counts)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, start, n_bytes = mixing.untrained(), mixing.untrained(), 0
        for runs, times in _distinct_runs(batches, part_tokens):
            mixing.train(mixer, shared.value, runs, times)
            n_bytes += times.sum()
        if n_bytes:
            yield _part(0, 0, np.concatenate(([n_bytes], n_bytes * mixer.weights.ravel(), (mixer.hits - start.hits).ravel())))

    mixer = mixing.untrained()
    for row in _added_up(texts.mapInArrow(learn, _PART), tasks).collect():
        n_bytes, *sums = np.frombuffer(row["sums"], dtype=np.float32).astype(float)
        mixer.weights = np.reshape(sums[: mixer.weights.size], mixer.weights.shape) / n_bytes
        mixer.hits += np.reshape(sums[mixer.weights.size :], mixer.hits.shape)
    shared.destroy()
    return mixing.Model(counts, mixer)


def _least_broadcast(scored: DataFrame) -> int:
    """The least number of occurrences that at most MAX_BROADCAST_WORDS words reach."""
    steps = scored.filter("n > 0").groupBy(F.ceil(F.log2("n") * 8).alias("step")).count().orderBy(F.desc("step")).collect()
    held, least = 0, None
    for row in steps:
        held += row["count"]
        if held > MAX_BROADCAST_WORDS:
            break
        least = row["step"]
    return 1 << 62 if least is None else int(2 ** ((least - 1) / 8)) + 1


def score_documents(documents: DataFrame, is_training: Column) -> DataFrame:
    """One row per row of ``documents``, learned from the texts where ``is_training`` holds.

    Columns: doc_id, n_tokens (words and one end), n_known (those that occur in
    training texts), train_tokens, base_score (log10 probability under smoothed
    word frequencies), score (that of the context-mixing model) and
    bits_per_byte (of the model, over words each followed by a blank, and the
    end).  A null text is empty: its only token is the end.
    """
    spark = documents.sparkSession
    counted = settled(count_words(documents, is_training), "word-counts")
    known = counted.filter("n > 0")
    n_words, n_tokens = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    model = spark.sparkContext.broadcast(fit_model(documents.filter(is_training), n_words, n_tokens))
    base = F.log10((F.col("n") + 0.1) / F.lit(n_tokens + 0.1 * (n_words + 1)))
    scored = counted.withColumn("base", base)
    least = _least_broadcast(scored)
    frequent = scored.filter(F.col("n") >= least).toPandas()
    places = {bytes(w): i for i, w in enumerate(frequent["word"])}
    values = np.append(frequent["base"].to_numpy(dtype=float), 0.0)  # the last one is for all other words
    table = spark.sparkContext.broadcast((places, values))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, values = table.value
        row = TaskContext.get().partitionId() << 40
        for batch in slices(batches, CODED_ROWS):
            texts = [coded(tokens(x)) for x in batch.column(1).to_pylist()]
            words = split_words(texts)
            text = pc.list_parent_indices(words).to_numpy()
            found = words.flatten().dictionary_encode()
            which = found.indices.to_numpy()
            at = np.fromiter(map(places.get, found.dictionary.to_pylist(), repeat(-1)), np.int64, len(found.dictionary))[which]
            rare, times = np.unique((text << 32 | which)[at < 0], return_counts=True)
            rest = pa.StructArray.from_arrays([found.dictionary.take(pa.array(rare & 0xFFFFFFFF)), pa.array(times)], ["word", "times"])
            columns = [
                np.arange(row, row + len(texts)),
                batch.column(0),
                words.value_lengths(),
                [len(x) for x in texts],
                np.bincount(text[at >= 0], minlength=len(texts)),
                np.bincount(text, weights=values[at], minlength=len(texts)),
                mixing.log10_probabilities(model.value, texts),
                pa.ListArray.from_arrays(np.searchsorted(rare >> 32, np.arange(len(texts) + 1)).astype(np.int32), rest),
            ]
            row += len(texts)
            yield pa.RecordBatch.from_arrays([pa.array(c).cast(f.type) for c, f in zip(columns, _SUMS)], schema=_SUMS)

    sums = settled(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(add_up, _SUM_COLUMNS), "document-sums")
    rare = (
        sums.select("row", F.explode("rare").alias("r"))
        .select("row", F.col("r.word").alias("word"), F.col("r.times").alias("times"))
        .join(scored.filter(F.col("n") < least), "word")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
            F.sum(F.col("times") * F.col("base")).alias("more_base"),
        )
    )
    more = lambda c: F.coalesce(F.col(c), F.lit(0))
    return (
        sums.join(rare, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + more("more_known")).cast("long").alias("n_known"),
            F.lit(n_tokens).cast("long").alias("train_tokens"),
            (F.col("base") + more("more_base")).alias("base_score"),
            "score",
            "n_bytes",
        )
        .withColumn("bits_per_byte", -F.col("score") * float(np.log2(10)) / F.col("n_bytes"))
        .drop("n_bytes")
    )


_SUMS = pa.schema(
    [(c, pa.int64()) for c in ("row", "doc_id", "n_tokens", "n_bytes", "n_known")]
    + [("base", pa.float64()), ("score", pa.float64())]
    + [("rare", pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())])))]
)
_SUM_COLUMNS = (
    "row long, doc_id long, n_tokens long, n_bytes long, n_known long, base double, score double, "
    "rare array<struct<word:binary,times:long>>"
)
