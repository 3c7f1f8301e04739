"""Secrets in texts: known forms, and other strings that look drawn at random.

Known forms are assignments to names such as ``password``, cloud access keys
and long hexadecimal strings.  Any other run of at least 20 letters, digits and
``+/=_-`` goes through a battery of randomness tests over the smallest alphabet
that holds it: chi-squared uniformity of its characters, the number of runs of
one character class, and the correlation of neighbouring characters.  A string
that a test finds unlikely for a random one is ordinary.

Evidence that a string is not ordinary comes from its pairs of neighbouring
characters, compared with how often such pairs occur in the corpus.  The probability
of the string as ordinary text over that as a random string bounds its p-value: by
Markov's inequality, ordinary text reaches a ratio of 1 to r in at most one case of r.
The Benjamini-Hochberg procedure over all strings tested, weighted by length because
long strings give more evidence, keeps the share of false finds small.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerstats.llm.inputs import SLICE_ROWS, slices

#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/=_-]{20,}")
ALPHABETS = (
    "0123456789",
    "0123456789abcdef",
    "0123456789ABCDEF",
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=_-",
)
#: Characters that pairs tell apart: letters in either case, digits, and all of ``+/=_-`` together.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0123456789-"
#: Occurrences that every pair is given beforehand, so that a small corpus says little.
PRIOR_PAIRS = 20
LEAST_RANDOM = 0.001
FALSE_FINDS = 0.001

Span = tuple[str, int, int]


def _class(char: str) -> int:
    return 0 if char.isdigit() else 1 if char.islower() else 2 if char.isupper() else 3


def _tail(z: float) -> float:
    """Probability that a standard normal value exceeds ``z``."""
    return 0.5 * math.erfc(z / math.sqrt(2))


def _symbols() -> np.ndarray:
    """For each byte the place of its symbol, or the number of symbols for bytes outside words."""
    places = np.full(256, len(SYMBOLS))
    for place, char in enumerate(SYMBOLS):
        places[[ord(char), ord(char.upper())]] = place
    places[list(b"+/=_-")] = len(SYMBOLS) - 1
    return places


PLACES = _symbols()


def count_pairs(texts: list[str]) -> np.ndarray:
    """How often each pair of neighbouring symbols occurs in ``texts``."""
    size = len(SYMBOLS) + 1
    places = PLACES[np.frombuffer("\n".join(texts).encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    pairs = np.bincount(places[:-1] * size + places[1:], minlength=size * size) if len(places) else np.zeros(size * size, dtype=int)
    return pairs.reshape(size, size)[:-1, :-1]


def pair_probabilities(counts: np.ndarray) -> np.ndarray:
    """log of the probability that a symbol follows another within a word."""
    smoothed = counts + PRIOR_PAIRS
    return np.log(smoothed / smoothed.sum(axis=1, keepdims=True))


#: Pairs of a corpus that says nothing: every string is as likely ordinary as random or more.
NO_PAIRS = pair_probabilities(np.zeros((len(SYMBOLS), len(SYMBOLS))))


def corpus_pairs(documents: DataFrame) -> np.ndarray:
    """``pair_probabilities`` of all texts of ``documents``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((count_pairs([x or "" for x in b.column(0).to_pylist()]) for b in slices(batches)), np.zeros(NO_PAIRS.shape, dtype=int))
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], ["pair", "n"])

    counts = np.zeros(NO_PAIRS.size)
    for row in documents.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        counts[row["pair"]] = row["n"]
    return pair_probabilities(counts.reshape(NO_PAIRS.shape))


def randomness(text: str, pairs: np.ndarray) -> tuple[float, float]:
    """How well ``text`` passes for random, and a bound of its p-value as ordinary text.

    The first number is the smallest p-value of the three tests times three.  The
    digits of an ordinary number are as good as random, so nothing speaks against one.
    """
    n = len(text)
    alphabet = next((a for a in ALPHABETS if set(text) <= set(a)), ALPHABETS[-1])
    k = len(alphabet)
    chi_squared = k / n * sum(text.count(c) ** 2 for c in set(text)) - n
    # The cube root of a chi-squared value over its degrees of freedom is nearly normal.
    spread = 2 / (9 * (k - 1))
    uniform = _tail((max(chi_squared / (k - 1), 0) ** (1 / 3) - 1 + spread) / math.sqrt(spread))

    classes = [_class(c) for c in text]
    shares = [sum(_class(c) == x for c in alphabet) / k for x in range(4)]
    change = 1 - sum(s * s for s in shares)
    changes = sum(a != b for a, b in zip(classes, classes[1:]))
    runs = 1.0 if not change else _tail(((n - 1) * change - changes) / math.sqrt((n - 1) * change * max(1 - change, 0.05)))

    place = {c: i for i, c in enumerate(alphabet)}
    places = [place[c] for c in text]
    mean = sum(places) / n
    power = sum((p - mean) ** 2 for p in places)
    together = sum((a - mean) * (b - mean) for a, b in zip(places, places[1:]))
    serial = 2 * _tail(abs(together / power) * math.sqrt(n)) if power else 0.0

    if alphabet.isdigit():
        return 3 * min(uniform, runs, serial), 1.0
    symbols = PLACES[np.frombuffer(text.encode(), dtype=np.uint8)]
    drawn = np.log(np.bincount(PLACES[np.frombuffer(alphabet.encode(), dtype=np.uint8)], minlength=len(SYMBOLS))[symbols[1:]] / k)
    ratio = float((pairs[symbols[:-1], symbols[1:]] - drawn).sum())
    return 3 * min(uniform, runs, serial), math.exp(min(ratio, 0.0))


def random_strings(text: str, pairs: np.ndarray) -> list[Span]:
    """Strings of ``text`` that pass for random, false finds controlled over the whole text."""
    tested = []
    for m in CANDIDATE.finditer(text):
        random, ordinary = randomness(m[0], pairs)
        tested.append((ordinary if random >= LEAST_RANDOM else 1.0, m.start(), m.end()))
    if not tested:
        return []
    mean = sum(end - start for _, start, end in tested) / len(tested)
    weighted = sorted((p * mean / (end - start), start, end) for p, start, end in tested)
    found = max((i for i, (p, _, _) in enumerate(weighted, 1) if p <= FALSE_FINDS * i / len(weighted)), default=0)
    return [("random", start, end) for _, start, end in weighted[:found]]


def find_secrets(text: str | None, pairs: np.ndarray = NO_PAIRS) -> list[Span]:
    """``(kind, start, end)`` in code points, end exclusive, by start, then in the order of KINDS.

    A random string that lies within a known form isn't listed again.  A null
    text has no spans.  Random strings are told by the ``pairs`` of ordinary text;
    without them only known forms are found.
    """
    text = text or ""
    spans: list[Span] = []
    if "=" in text or ":" in text:
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = list(spans)
    spans += [s for s in random_strings(text, pairs) if not any(a <= s[1] and s[2] <= b for _, a, b in known)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column, pairs: np.ndarray) -> Column:
    """``find_secrets`` of a text column: array of ``(kind, start, end)``."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def find(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t, pairs)] for t in texts])

    return find.asNondeterministic()(text)  # keeps Spark from running it once per use


def scan_documents(documents: DataFrame) -> DataFrame:
    """``(doc_id, secrets)``, one row per row of ``documents``; ``secrets`` is empty where none is found."""
    return documents.select("doc_id", secret_spans(F.col("text"), corpus_pairs(documents)).alias("secrets"))


def redact(text: Column, pairs: np.ndarray, mark: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mark``; overlapping secrets become one mark.

    ``pairs`` are those of ``corpus_pairs``.
    """

    @F.arrow_udf("string")
    def blank(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            for at in range(0, len(texts), SLICE_ROWS):  # a whole batch of new texts would take much memory
                part = texts.slice(at, SLICE_ROWS).to_pylist()
                yield pa.array([t if t is None else redacted(t, mark, pairs) for t in part], pa.string())

    return blank(text)


def redacted(text: str, mark: str, pairs: np.ndarray = NO_PAIRS) -> str:
    out, at = [], 0
    for _, start, end in find_secrets(text, pairs):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:]
