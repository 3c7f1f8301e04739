"""Token ids and token counts of whole texts, as the ``tokenizers`` library gives them.

A tokenizer splits a text into pre-tokens before it merges anything, so equal
words get equal tokens wherever they stand.  Both encoders here cut a text at
places where a pre-token always ends, look the pieces up in a table, and send
only pieces not seen before through the library.  Tables stop growing at a
fixed size; later pieces are then encoded each time.  As most different pieces
of a corpus occur once, the byte-level tables take a piece in when it comes
back, which saves memory and leaves their room to the pieces that recur.

``count_tokens`` adds a tier before the workers' own tables: a first pass
counts words within each task, keeps each task's most frequent ones, and the
overall most frequent words with their token counts are broadcast as one table
of fixed size.  Only those summaries are shuffled, never the words of the texts.
"""

from __future__ import annotations

import os
from array import array
from codecs import charmap_decode
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerstats.llm.inputs import slices

TABLE_WORDS = 400_000
LONGEST_KEPT = 48
#: Marks for pieces seen once; two pieces that share one only make a piece enter its table early.
MARKS = 1 << 21
#: The only places at which odd spacing is cut: one blank with text on both sides.
SINGLE_BLANK = regex.compile(r"(?<=\S) (?=\S)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_vocabulary(path: str) -> str:
    """The vocabulary file's text, to be broadcast: executors need no access to the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _library(vocabulary: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _byte_letters() -> dict[int, str]:
    """The printable characters by which byte-level vocabularies write bytes: itself, or the next from 256 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in own)
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_LETTERS = "".join(letter for _, letter in sorted(_byte_letters().items()))


class _OddSpacing(Exception):
    pass


class _Pieces(dict):
    """Ids, as little-endian 32-bit integers, of pieces that follow ``lead`` in a text."""

    def __init__(self, tokenizer, lead: str, starts: _Pieces | None):
        self.tokenizer, self.lead = tokenizer, lead
        self.merged = tokenizer.model.tokenize
        self.starts = self if starts is None else starts
        self.seen = bytearray(MARKS)

    def encode(self, piece: str) -> bytes:
        ids = self.tokenizer.encode(self.lead + piece, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha():
            ids = self.encode_letters(piece)
        else:
            if self.lead and (not piece or piece[0].isspace()):
                raise _OddSpacing
            if "\n" in piece and len(piece) > 1:
                lines = piece.split("\n")
                if lines == piece.split():
                    new_line = self.starts["\n"]
                    return self[lines[0]] + b"".join([new_line + self.starts[x] for x in lines[1:]])
            stem = piece.rstrip(punctuation)
            if stem != piece and stem.isalpha():
                ids = self[stem] + self.starts[piece[len(stem) :]]
            else:
                ids = self.encode(piece)
        room = TABLE_WORDS if piece.isalpha() else TABLE_WORDS // 2  # words cost most to encode again
        if len(self) < room and len(piece) <= LONGEST_KEPT:
            mark = hash(piece) % MARKS
            if self.seen[mark]:
                self[piece] = ids
            else:
                self.seen[mark] = 1
        return ids

    def encode_letters(self, word: str) -> bytes:
        """Ids of a run of letters: one pre-token, so only the merges are asked for."""
        written, _ = charmap_decode((self.lead + word).encode(), "strict", BYTE_LETTERS)
        return array("I", [t.id for t in self.merged(written)]).tobytes()


class ByteEncoder:
    """Ids of a byte-level vocabulary whose pre-tokens take one leading blank."""

    def __init__(self, vocabulary: str):
        tokenizer = _library(vocabulary)
        self.starts = _Pieces(tokenizer, "", None)
        self.inner = _Pieces(tokenizer, " ", self.starts)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers, without added special tokens."""
        try:
            return self._joined(text.split(" "))
        except _OddSpacing:
            first, *rest = SINGLE_BLANK.split(text)
            odd = [self.starts.encode(first)]
            return b"".join(odd + [self.inner[x] if x in self.inner else self.inner.encode(x) for x in rest])

    def _joined(self, pieces: list[str]) -> bytes:
        first = pieces[0]
        if first[-1:].isspace() or first[:1].isspace():
            raise _OddSpacing
        head = self.starts[first] if first else b""
        if not first and len(pieces) > 1 and not pieces[1]:
            raise _OddSpacing
        return head + b"".join(map(self.inner.__getitem__, pieces[1:]))


@lru_cache(maxsize=2)
def byte_encoder(vocabulary: str) -> ByteEncoder:
    """One encoder per worker process, so that its tables serve all its tasks."""
    return ByteEncoder(vocabulary)


def words_of(text: str) -> list[str]:
    """The text's runs without white space, which the four ASCII separators aren't to the tokenizers."""
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return regex.findall(r"(?:\S|[\x1c-\x1f])+", text)
    return text.split()


class _Lengths(dict):
    """Token counts of words for a vocabulary that drops white space."""

    def __init__(self, vocabulary: str):
        self.tokenizer = _library(vocabulary)

    def __missing__(self, word: str) -> int:
        if len(word) > 1 and word[-1] in (",", ".") and word[:-1].lower().isalpha():
            n = self[word[:-1]] + self.encode(word[-1])
        else:
            n = self.encode(word)
        if len(self) < TABLE_WORDS and len(word) <= LONGEST_KEPT:
            self[word] = n
        return n

    def encode(self, word: str) -> int:
        return len(self.tokenizer.encode(word, add_special_tokens=False).ids)


@lru_cache(maxsize=2)
def word_lengths(vocabulary: str) -> _Lengths:
    return _Lengths(vocabulary)


def frequent_words(texts: DataFrame, column: str, n_words: int, kept_per_task: int) -> list[str]:
    """About the ``n_words`` most frequent words of all texts, from per-task counts.

    A task that holds too many different words drops those it has seen least.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                seen.update(words_of(text or ""))
            if len(seen) > 40 * kept_per_task:
                seen = Counter(dict(seen.most_common(10 * kept_per_task)))
        top = [(w, n) for w, n in seen.most_common(kept_per_task) if len(w) <= LONGEST_KEPT]
        yield pa.RecordBatch.from_pydict({"word": [w for w, _ in top], "n": [n for _, n in top]}, _WORD_COUNTS)

    summary = texts.select(column).mapInArrow(count, "word string, n long")
    top = summary.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(n_words)
    return [r["word"] for r in top.collect()]


_WORD_COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])


def count_tokens(
    documents: DataFrame, vocabulary_path: str, limit: int = 2048, n_frequent: int = 16_384, kept_per_task: int = 16_384
) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)``, one row per row of ``documents``.

    ``n_tokens`` counts the tokens of the whole text without added special
    tokens; strings of special tokens inside a text count as the library treats
    them.  A null text is empty and has no tokens; null and repeated ids are
    kept as they are.  For vocabularies whose tokens never span white space.
    """
    spark = documents.sparkSession
    vocabulary = load_vocabulary(vocabulary_path)
    lengths = _Lengths(vocabulary)
    frequent = {w: lengths.encode(w) for w in frequent_words(documents, "text", n_frequent, kept_per_task)}
    shared = spark.sparkContext.broadcast((vocabulary, frequent))

    @F.pandas_udf("long")
    def n_tokens(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary, frequent = shared.value
        own = word_lengths(vocabulary)

        def total(text: str | None) -> int:
            words = words_of(text or "")
            found = list(map(frequent.get, words))
            if None in found:
                return sum(own[w] if n is None else n for w, n in zip(words, found))
            return sum(found)

        for texts in parts:
            yield texts.map(total, na_action=None).astype("int64")

    return documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens("text").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
