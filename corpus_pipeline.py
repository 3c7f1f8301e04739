"""Pipeline from raw documents to packed training sequences.

Each stage takes ``(spark, docs, source_dir)``, works on all documents that the
stage before it kept, and returns a DataFrame.  All but the last return the
columns of ``documents``.  ``run`` writes every stage's result to the shared
folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerstats.llm import contamination, language, packing, secrets, simhash, tokens
from peerstats.llm.inputs import settled
from peerstats.llm.jobs import BYTE_VOCABULARY
from peerstats.sources.tables import read_table


#: Tells rows apart, as ids may be missing or repeat.
ROW = "number of the row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row, written once so that every later read sees the same numbers."""
    return settled(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-rows")


def texts_by_row(rows: DataFrame) -> DataFrame:
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose number isn't in ``dropped``, without their numbers.

    The numbers are written first, so that Spark knows their size when it chooses
    between broadcasting them and a shuffle.
    """
    return rows.join(settled(dropped.select(ROW).distinct(), "dropped-rows"), ROW, "left_anti").drop(ROW)


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with a language, which is filled in where it wasn't known.

    Those whose text is null or has no letter go.
    """
    found = language.language_of(F.col("text"), language.language_prototypes(docs))
    marked = docs.withColumn("language of the text", found)
    predicted = F.col("language of the text.lang")  # null if no document names a language
    kept = marked.filter(F.coalesce(predicted, F.lit("")) != language.UNDETERMINED)
    return kept.withColumn("lang", F.coalesce("lang", predicted)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates.

    A document without an id is kept only if no other of its group has one.
    """
    rows = numbered(docs)
    groups = simhash.near_duplicates(texts_by_row(rows)).select(F.col("doc_id").alias(ROW), "component_id")
    members = settled(groups.join(rows.select(ROW, "doc_id"), ROW), "duplicate-groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no id"), "doc_id", ROW))
    kept = members.groupBy("component_id").agg(first.alias("first")).select(F.col("first")[ROW].alias(ROW))
    return without(rows, members.join(kept, ROW, "left_anti")).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that contain no item of the ``benchmark`` table.

    Items of a few words only occur in ordinary text too, and take no document out.
    """
    rows = numbered(docs)
    found = contamination.contained_items(texts_by_row(rows), read_table(spark, source_dir, "benchmark"))
    found = found.filter(F.col("n_words") >= contamination.SHINGLE_WORDS)
    return without(rows, found.select(F.col("doc_id").alias(ROW))).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    redacted = docs.withColumn("text", secrets.redact(F.col("text"), secrets.corpus_pairs(docs)))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' tokens packed into sequences: one row per piece of a document."""
    return packing.pack_documents(docs, tokens.tokenizer_path(BYTE_VOCABULARY))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The packed sequences of ``documents`` in ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, source_dir), name)
    return docs
