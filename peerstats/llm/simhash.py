"""Near-duplicate documents by 64-bit fingerprints that differ in few bits.

Fingerprints are compared with a covering family of bit masks.  Every bit
position has a random non-zero label of ``distance + 1`` bits, and there is one mask per
non-zero pattern of that length: it keeps the positions whose label has an odd
overlap with the pattern.  For any ``distance`` positions there is a pattern
whose overlap with all their labels is even, so two fingerprints that close
agree under at least one mask, with certainty.

Fingerprints that agree with another under a mask are then linked exactly and
without comparing pairs: each is listed under itself and under the 64
fingerprints one bit away.  Two fingerprints differ in at most two bits exactly
when their lists meet, and all that meet in one place are that close to each
other, so one link to the smallest of them is enough.  The work stays in
proportion to the fingerprints, however large a group is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerstats.llm.inputs import settled, values
from peerstats.operators.clusters import connected_components

BITS = 64
#: The bit distance at which lists of one-bit neighbours meet.
DISTANCE = 2


def fingerprint(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """The bits set in over half of the text's shingle hashes, as an unsigned integer."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        octets = hashes[at : at + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(text: Column, shingle_words: int) -> Column:
    """``fingerprint`` of a text column as a signed 64-bit integer; a null text is empty."""

    @F.arrow_udf("long")
    def of(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            found = [fingerprint(x or "", shingle_words) for x in values(texts)]
            yield pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return of(text)


def covering_masks(distance: int, seed: int = 1) -> list[int]:
    """Masks under one of which any two values agree that differ in ``distance`` bits or fewer."""
    n_masks = 2 ** (distance + 1) - 1
    labels = np.random.default_rng(seed).permutation(np.arange(BITS) % n_masks + 1).tolist()
    return [
        sum(1 << i for i, label in enumerate(labels) if (label & pattern).bit_count() % 2)
        for pattern in range(1, n_masks + 1)
    ]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def linked_fingerprints(distinct: DataFrame) -> DataFrame:
    """``(fp, label)``: the least ``node`` reachable over fingerprints at most two bits apart.

    ``distinct`` has each fingerprint ``fp`` once, with a ``node`` id.  Only
    fingerprints with a link are returned.
    """
    masks = [F.lit(_signed(m)) for m in covering_masks(DISTANCE)]
    tables = distinct.select(
        "fp", "node", F.posexplode(F.array(*[F.col("fp").bitwiseAND(m) for m in masks])).alias("mask", "key")
    )
    shared = tables.groupBy("mask", "key").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).filter("low <> high")
    near = tables.join(shared.select("mask", "key"), ["mask", "key"], "left_semi").select("fp", "node").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(BITS)])
    places = near.select("node", F.explode(F.transform(flips, lambda m: F.col("fp").bitwiseXOR(m))).alias("place"))
    centres = places.groupBy("place").agg(F.min("node").alias("src"), F.max("node").alias("last")).filter("src <> last")
    links = places.join(centres.select("place", "src"), "place").filter("node <> src")
    links = links.select("src", F.col("node").alias("dst")).distinct().checkpoint()
    ends = links.select(F.col("src").alias("v")).union(links.select(F.col("dst").alias("v")))
    return connected_components(ends, links).join(distinct, F.col("v") == F.col("node")).select("fp", "label")


def near_duplicates(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``documents``.

    Texts are lower-cased (A-Z) and cut into overlapping runs of
    ``shingle_words`` words; a shorter text is one run, and one without words,
    or null, has fingerprint zero and is linked like any other.  Documents are
    linked when their fingerprints differ in two bits or fewer;
    ``component_id`` is the smallest ``doc_id`` that links lead to.  A document
    without an id takes part; a component of nothing else has a null id.
    """
    marked = settled(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), fingerprints(F.col("text"), shingle_words).alias("fp")),
        "fingerprints",
    )
    groups = marked.groupBy("fp").agg(F.min("doc_id").alias("least"))
    # The fingerprint serves as the graph's vertex, so ids may repeat or be null.
    linked = linked_fingerprints(groups.select("fp", F.col("fp").alias("node"))).withColumnRenamed("label", "root")
    rooted = groups.join(linked, "fp", "left").withColumn("root", F.coalesce("root", "fp")).checkpoint()
    components = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return marked.join(components.select("fp", "component_id"), "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
