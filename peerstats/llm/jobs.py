"""Entry points of the training-data operators, each taking ``(spark, source_dir)``.

``source_dir`` holds ``documents``, ``embeddings``, ``pages`` and ``benchmark``
as Parquet datasets named after the table.  Tokenizer files come from the folder
that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerstats.llm import (
    contamination, inner_products, language, neighbours, packing, scoring, secrets, simhash, token_files, tokens, urls
)
from peerstats.llm.inputs import id_remainder
from peerstats.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
URL_RULES: tuple[urls.Rule, ...] = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def _held_out(parts: int, part: int) -> Column:
    """Whether a document is held out of training; one without an id is."""
    return F.coalesce(id_remainder(F.col("doc_id"), parts) == part, F.lit(True))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector id."""
    rows = read_table(spark, source_dir, "embeddings")
    return neighbours.nearest_neighbours(rows, F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents."""
    documents = read_table(spark, source_dir, "documents")
    held_out = _held_out(4, 2)
    prototypes = language.language_prototypes(documents.filter(~held_out))
    found = language.language_of(F.col("text"), prototypes)
    return documents.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's log-probability, learned from nine tenths of the documents."""
    documents = read_table(spark, source_dir, "documents")
    scores = scoring.score_documents(documents, ~_held_out(10, 0))
    return scores.select("doc_id", _held_out(10, 0).alias("held_out"), *scores.columns[1:])


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 2048 tokens."""
    documents = read_table(spark, source_dir, "documents")
    return tokens.count_tokens(documents, tokens.tokenizer_path(WORD_VOCABULARY))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    documents = read_table(spark, source_dir, "documents")
    return packing.pack_documents(documents, tokens.tokenizer_path(BYTE_VOCABULARY))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules or by a classifier trained on URLs that rules decide."""
    pages = read_table(spark, source_dir, "pages")
    return urls.judge_urls(pages, URL_RULES, urls.labelled_by_rules(pages, URL_RULES))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the items."""
    return contamination.contained_items(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")
    )


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in each document: counts of the known forms, their digest, and all spans."""
    found = secrets.scan_documents(read_table(spark, source_dir, "documents"))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    known = lambda spans: F.filter(spans, lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(known(F.col("secrets"))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, source_dir, "documents"))


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents written as packed token files, and what the files hold."""
    documents = read_table(spark, source_dir, "documents")
    return token_files.token_file_index(documents, tokens.tokenizer_path(BYTE_VOCABULARY))


def greatest_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 greatest inner products of every fiftieth vector id with all others, on components in 256ths."""
    rows = read_table(spark, source_dir, "embeddings").select("vec_id", inner_products.scaled(F.col("embedding")).alias("vector"))
    return inner_products.greatest_products(rows, F.col("vec_id") % 50 == 0)
