"""Test items that occur inside documents, found by MinHash containment.

Items and documents are sets of word shingles.  Items are short and documents
may be very long, so only items are sketched: the smallest of an item's shingle
hashes, a uniform sample of its shingles.  Items are partitioned by size, and a
partition's sketches hold one hash more than its largest item may miss at the
wanted containment.  A document that contains enough of an item therefore
always holds a hash of its sketch, however long the document is.  For every
such pair the exact share of the item's shingles is then counted on the
shingles' texts.  An item too short for a shingle of the full width is a single
narrower one, and is looked for among the documents' runs of so many words.

Everything is a column expression, so documents are scanned once per block of
sketches and nothing but the candidate pairs is joined.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from peerstats.llm.inputs import settled

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Sketch hashes looked up in one scan of the documents.
BLOCK_HASHES = 20_000


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Lower-case words; anything but letters and digits separates them."""
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " "))


def _each_shingle(text: Column, make: Callable[..., Column], n: int) -> Column:
    def shingles(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - n, F.lit(0)))
        return (
            F.when(F.size(w) >= n, F.transform(starts, lambda i: make(*[w[i + k] for k in range(n)])))
            .when(F.size(w) > 0, F.array(make(F.concat_ws(" ", w))))
            .otherwise(F.array(make(F.lit(""))))
        )

    return _with(words(text), shingles)


def shingle_hashes(text: Column, n_words: int = SHINGLE_WORDS) -> Column:
    """64-bit hashes of the text's shingles of ``n_words``; a shorter text is one shingle."""
    return _each_shingle(text, F.xxhash64, n_words)


def shingle_texts(text: Column, n_words: int = SHINGLE_WORDS) -> Column:
    """The text's shingles, words joined by blanks; a shorter text is one shingle."""
    return _each_shingle(text, lambda *w: F.concat_ws(" ", *w), n_words)


def item_sketches(items: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``(number, sketch)`` of the items whose shingles have ``width`` words.

    Partition p holds the items of 2^p to 2^(p+1) - 1 different shingles.
    """
    hashes = F.array_sort(F.array_distinct(shingle_hashes(F.col("text"), width)))
    sized = items.filter(F.least("n_words", F.lit(SHINGLE_WORDS)) == width).select("number", hashes.alias("hashes"))
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("hashes"))) + 1) - 1
    kept = F.floor(largest * F.lit(round(1 - CONTAINMENT, 6))).cast("int") + 1
    return sized.select("number", F.slice("hashes", F.lit(1), kept).alias("sketch"))


def _candidates(text: Column, sketches: list[Row], width: int) -> Column:
    """Numbers of the items of which the text holds a sketch hash."""
    numbers: dict[int, list[int]] = {}
    for row in sketches:
        for h in row["sketch"]:
            numbers.setdefault(h, []).append(row["number"])
    keys = ", ".join(f"{h}L" for h in numbers)
    values = ", ".join(f"array({', '.join(f'{n}L' for n in found)})" for found in numbers.values())
    items_of = F.expr(f"map_from_arrays(array({keys}), array({values}))")
    held = F.filter(shingle_hashes(text, width), lambda h: h.isin(list(numbers)))
    return F.array_distinct(F.flatten(F.transform(held, lambda h: items_of[h])))


def _contained(documents: DataFrame, items: DataFrame, width: int) -> list[DataFrame]:
    """Pairs of documents and contained items whose shingles have ``width`` words, one table per block of sketches."""
    sketches = item_sketches(items.withColumnRenamed("item_text", "text"), width)
    n_hashes = sketches.agg(F.sum(F.size("sketch"))).first()[0] or 0
    n_blocks = -(-n_hashes // BLOCK_HASHES)
    wanted = F.array_distinct(shingle_texts(F.col("item_text"), width))
    found = []
    for block in range(n_blocks):
        own = sketches.filter(F.pmod(F.hash("number"), F.lit(n_blocks)) == block).collect()
        if own:
            pairs = documents.select("doc_id", "text", F.explode(_candidates(F.col("text"), own, width)).alias("number"))
            found.append(
                pairs.join(items, "number").select(
                    "doc_id",
                    "item_id",
                    F.size(F.array_intersect(wanted, shingle_texts(F.col("text"), width))).alias("n_shared"),
                    F.size(wanted).alias("n_item"),
                    "n_words",
                )
            )
    return found


def contained_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, n_shared, n_item, containment, n_words)`` for every item that a document contains.

    An item is contained if at least 80% of its different five-word shingles
    occur in the document.  An item of fewer than five words is contained where
    exactly these words follow each other; ``n_words``, the item's length, lets
    callers treat such matches apart.  Null texts and texts without a word neither
    contain nor are contained.  Equal rows of ``documents`` are each reported;
    equal rows of ``items`` count once.
    """
    numbered = settled(
        items.select("item_id", F.col("text").alias("item_text")).distinct()
        .withColumns({"number": F.monotonically_increasing_id(), "n_words": F.size(words(F.col("item_text")))}),
        "test-items",
    )
    widths = numbered.filter("n_words > 0").select(F.least("n_words", F.lit(SHINGLE_WORDS)).alias("width")).distinct().collect()
    found = [pairs for row in widths for pairs in _contained(documents, numbered, row["width"])]
    if not found:
        kinds = documents.select("doc_id").schema.fields + items.select("item_id").schema.fields
        counts = ", ".join(f"{c} int" for c in ("n_shared", "n_item", "n_words"))
        found = [documents.sparkSession.createDataFrame([], ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kinds) + ", " + counts)]
    return reduce(DataFrame.unionByName, found).select(
        "doc_id", "item_id", "n_shared", "n_item", (F.col("n_shared") / F.col("n_item")).alias("containment"), "n_words"
    ).filter(F.col("n_shared") >= F.lit(CONTAINMENT) * F.col("n_item") - 1e-9)
