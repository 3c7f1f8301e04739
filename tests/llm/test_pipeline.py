"""The pipeline's stages on a small corpus made up for the test."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, sentence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = sentence(500, 30)
CLEAN = {i: sentence(i, 60 + i) for i in range(20)}


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    texts = dict(CLEAN)
    texts[100] = texts[101] = CLEAN[3]  # copies
    texts[102] = f"{sentence(102, 50)} {ITEM} {sentence(103, 50)}"
    texts[103] = f"{sentence(104, 40)} password=b7db7aa4a5fcc78305 {sentence(105, 40)}"  # a made-up credential
    texts |= {200 + i: t for i, t in enumerate(ODD_TEXTS)}
    rows = [(i, t, "la", "s", len(t or "")) for i, t in texts.items()] + [(5, CLEAN[5], "la", "s", len(CLEAN[5]))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_stages_keep_clean_documents_and_take_effect(spark, source_dir):
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, source_dir).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = sorted(r["doc_id"] for r in docs.collect())
        assert set(CLEAN) <= set(kept[name])
    letters = {200 + i for i, t in enumerate(ODD_TEXTS) if any(c.isalpha() for c in t or "")}
    assert {i for i in kept["language"] if i >= 200} == letters
    assert not {100, 101} & set(kept["near_duplicates"]) and kept["near_duplicates"].count(5) == 1
    assert set(kept["near_duplicates"]) - set(kept["decontamination"]) == {102}
    assert kept["secrets"] == kept["decontamination"]
    redacted = docs.filter("doc_id = 103").first()
    assert "b7db7aa4" not in redacted["text"] and "[secret]" in redacted["text"] and redacted["n_chars"] == len(redacted["text"])


def test_run_packs_what_the_stages_keep(spark, source_dir):
    pieces = corpus_pipeline.run(spark, source_dir)
    assert set(CLEAN) <= {r["doc_id"] for r in pieces.collect()}
    assert pieces.groupBy("sequence_id").sum("length").filter("`sum(length)` > 1024").count() == 0


def test_stages_take_empty_tables(spark, source_dir):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, source_dir).count() == 0


def test_rows_with_missing_or_repeated_ids_are_judged_by_their_own_text(spark, source_dir):
    x, y, z = CLEAN[1], CLEAN[2], CLEAN[3]
    leaked = f"{sentence(110, 50)} {ITEM} {sentence(111, 50)}"
    texts = [(5, x), (7, x), (5, y), (3, y), (None, x), (None, z), (None, z), (None, leaked), (9, leaked), (9, CLEAN[4])]
    docs = spark.createDataFrame([(i, t, "la", "s", len(t)) for i, t in texts], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, source_dir)
    kept = sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=repr)
    assert kept == sorted([(5, x), (3, y), (None, z), (9, CLEAN[4])], key=repr)


def test_missing_languages_are_filled_in(spark, data_root):
    given = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").filter("lang IS NOT NULL")
    hidden = F.when(F.col("doc_id") % 10 != 0, F.col("lang"))
    docs = corpus_pipeline.known_language(spark, given.withColumn("lang", hidden), "")
    rows = docs.join(given.select("doc_id", F.col("lang").alias("true")), "doc_id").filter("doc_id % 10 = 0").select("lang", "true").collect()
    assert sum(r["lang"] == r["true"] for r in rows) >= 0.95 * len(rows) > 50
