"""Language of a text from hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1.  Three letters in a row
become one vector by shifting the first letter's vector twice, the second's
once, and multiplying all three; the vectors of all such runs of a text are
added up.  A language's prototype is the sum of its training texts' unit
vectors, and a text gets the language whose prototype has the largest cosine
with its own vector.  Anything but letters counts as one gap between words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerstats.llm.inputs import values

DIMENSIONS = 1024
#: Letters share 63 vectors: a-z have their own, others are spread over the rest; 0 is the gap.
SLOTS = 64
UNDETERMINED = "und"
MAX_TRAINING_TEXTS = 20_000
#: Runs of letters whose vectors are made at once: few enough for a processor's cache.  Sums of whole numbers stay exact.
BLOCK_RUNS = 256


@lru_cache(maxsize=1)
def _letter_slots() -> np.ndarray:
    slots = np.zeros(0x110000, dtype=np.int32)
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
    slots[letters] = 27 + letters * 7 % (SLOTS - 27)
    slots[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return slots


@lru_cache(maxsize=1)
def _vectors() -> tuple[np.ndarray, np.ndarray]:
    """The vectors of two letters in a row, and those of the letter after them."""
    letters = np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.int8), (SLOTS, DIMENSIONS))
    pairs = np.roll(letters, 2, axis=1)[:, None] * np.roll(letters, 1, axis=1)[None]
    return pairs.reshape(SLOTS * SLOTS, DIMENSIONS), letters


def profile(text: str | None) -> np.ndarray | None:
    """The text's unit vector, or None if it has no letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    slots = _letter_slots()[codes]
    if not slots.any():
        return None
    slots = np.concatenate(([0], slots, [0]))
    slots = slots[np.concatenate(([True], (slots[1:] != 0) | (slots[:-1] != 0)))]
    runs = (slots[:-2] * SLOTS + slots[1:-1]) * SLOTS + slots[2:]
    if len(runs) > 2000:
        counts = np.bincount(runs, minlength=1)
        runs = np.flatnonzero(counts)
        counts = counts[runs]
    else:
        runs, counts = np.unique(runs, return_counts=True)
    pairs, letters = _vectors()
    total = np.zeros(DIMENSIONS, dtype=np.float32)
    for at in range(0, len(runs), BLOCK_RUNS):
        part = runs[at : at + BLOCK_RUNS]
        vectors = pairs[part // SLOTS] * letters[part % SLOTS]
        total += counts[at : at + BLOCK_RUNS].astype(np.float32) @ vectors.astype(np.float32)
    length = np.linalg.norm(total)
    return total / length if length else total


def language_prototypes(texts: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> dict[str, np.ndarray]:
    """Unit prototypes by language from columns ``doc_id``, ``text`` and ``lang``.

    Learns from the rows that have a language, from about ``max_texts`` of them
    (chosen by a hash of the id) if there are more.
    """
    labelled = texts.select("doc_id", "text", "lang").filter("lang IS NOT NULL")
    n = labelled.count()
    if n > max_texts:
        labelled = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < max_texts)

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                if (vector := profile(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + vector.astype(float)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "total": [x.tolist() for x in sums.values()]})

    totals: dict[str, np.ndarray] = {}
    # The rows are bounded in number by now, and so are the tasks that send their sums.
    for row in labelled.select("text", "lang").repartition(12).mapInPandas(bundle, "lang string, total array<double>").collect():
        totals[row["lang"]] = totals.get(row["lang"], 0) + np.array(row["total"])
    return {lang: totals[lang] / max(np.linalg.norm(totals[lang]), 1e-12) for lang in sorted(totals)}


def language_of(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """Struct ``(lang, score)``: the closest language and its cosine, cut off at 0 and 1.

    A text that is null or has no letter is ``und`` with score 0.  When no
    language was learned, the others have a null language and score 0.  Ties go
    to the first language by name.
    """
    names, matrix = list(prototypes), np.array(list(prototypes.values()), dtype=np.float32)

    @F.arrow_udf("lang string, score double")
    def predict(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            found = []
            for text in values(texts):
                vector = profile(text)
                if vector is None or not names:
                    found.append((UNDETERMINED if vector is None else None, 0.0))
                else:
                    cosines = matrix @ vector
                    best = int(cosines.argmax())
                    found.append((names[best], min(1.0, max(0.0, float(cosines[best])))))
            yield pa.array(found, pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return predict.asNondeterministic()(text)  # keeps Spark from running it once per use


def predict_languages(documents: DataFrame, training: DataFrame) -> DataFrame:
    """``(doc_id, lang_pred, score)``, one row per row of ``documents``, learned from ``training``."""
    found = language_of(F.col("text"), language_prototypes(training))
    return documents.select("doc_id", found.alias("found")).select(
        "doc_id", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
