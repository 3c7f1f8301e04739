"""Token ids, token counts, packing and token files against the tokenizers library."""

import math
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from peerstats.llm import packing, token_files, tokens
from tests.llm.rows import ODD_TEXTS, documents, sentence

BYTE = tokens.tokenizer_path("byte_bpe_50k.json")
WORD = tokens.tokenizer_path("word_bpe_49k.json")
TEXTS = ODD_TEXTS + [sentence(i, 3 + 70 * i) for i in range(40)]
PARTS = [" ", "  ", "\n", "\t", "a", "Bar", "'s", ",", ".", "12", "é", "\u0301", "<|endoftext|>", "\x1c", "\x85", "İ", "\0", "_"]


def library_ids(path, text):
    return tokens._library(tokens.load_vocabulary(path)).encode(text or "", add_special_tokens=False).ids


def with_end(text):
    return np.array(library_ids(BYTE, text) + [2], dtype="<u4")


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=12).map("".join) | st.text(max_size=30))
def test_ids_and_lengths_are_those_of_the_library(text):
    encoder = tokens.byte_encoder(tokens.load_vocabulary(BYTE))
    lengths = tokens.word_lengths(tokens.load_vocabulary(WORD))
    assert np.frombuffer(encoder.encode(text), dtype="<u4").tolist() == LIBRARY[BYTE].encode(text, add_special_tokens=False).ids
    assert sum(lengths[w] for w in tokens.words_of(text)) == len(LIBRARY[WORD].encode(text, add_special_tokens=False).ids)


def test_tables_take_in_only_pieces_that_recur():
    encoder = tokens.ByteEncoder(tokens.load_vocabulary(BYTE))
    first = encoder.encode("one two, three")
    assert not encoder.inner and not encoder.starts
    assert encoder.encode("one two, three") == first
    assert {"two", "two,", "three"} == set(encoder.inner)


LIBRARY = {path: tokens._library(tokens.load_vocabulary(path)) for path in (BYTE, WORD)}


def test_token_counts(spark):
    got = tokens.count_tokens(documents(spark, TEXTS), WORD, n_frequent=20, kept_per_task=30).collect()
    expected = []
    for i, text in enumerate(TEXTS):
        n = len(library_ids(WORD, text))
        expected.append((i, len((text or "").encode()), n, n > 2048))
    assert sorted(map(tuple, got)) == expected
    assert tokens.count_tokens(documents(spark, []), WORD).count() == 0


def test_packing_places_every_piece_once_and_wastes_little(spark):
    texts = TEXTS + TEXTS[-5:]
    ids = list(range(len(TEXTS))) + [None, *range(4)]
    rows = packing.pack_documents(documents(spark, texts, ids), BYTE).collect()
    sequences, found = defaultdict(list), []
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        found.append((repr(r["doc_id"]), r["piece"], r["start"], r["length"], r["ids_crc32"]))
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 1024
    expected, total = [], 0
    for doc_id, text in zip(ids, texts):
        whole = with_end(text)
        total += len(whole)
        first = len(whole) % 1024 or 1024
        starts = [0, *range(first, len(whole), 1024)]
        for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(whole)])):
            expected.append((repr(doc_id), piece, a, b - a, zlib.crc32(whole[a:b].tobytes())))
    assert sorted(found) == sorted(expected)
    assert len(sequences) <= math.ceil(total / 1024) + 2
    assert packing.pack_documents(documents(spark, []), BYTE).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 200), max_size=12))
def test_plan_uses_every_length_as_often_as_it_occurs(histogram):
    counts = np.zeros(41, dtype=np.int64)
    counts[list(histogram)] = list(histogram.values())
    used = np.zeros_like(counts)
    for times, pieces in packing.pack_lengths(counts, rounds=20):
        assert sum(pieces) <= 40
        np.add.at(used, list(pieces), times)
    assert (used == counts).all()


def test_plan_comes_close_to_the_least_number_of_sequences():
    counts = np.random.default_rng(5).integers(0, 300, 129)
    n_sequences = sum(times for times, _ in packing.pack_lengths(counts))
    assert n_sequences <= 1.001 * len(packing._best_fit(counts))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50_000) | st.integers(0, 1), max_size=300))
def test_packed_words_round_trip(values):
    values = np.array(values, dtype=np.uint64)
    assert (token_files.unpack_words(token_files.pack_words(values)) == values).all()


def test_small_ids_share_words():
    assert len(token_files.pack_words(np.full(1000, 7))) == 50
    assert len(token_files.pack_words(np.full(999, 50_000))) == 333


def test_token_files_hold_the_corpus_in_order(spark):
    order = np.random.default_rng(2).permutation(len(TEXTS)).tolist()
    rows = token_files.token_file_index(documents(spark, [TEXTS[i] for i in order], order), BYTE).collect()
    start, expected = 0, []
    for i, text in enumerate(TEXTS):
        ids = with_end(text)
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, rows)) == expected
    assert token_files.token_file_index(documents(spark, []), BYTE).count() == 0


def test_token_files_keep_rows_without_or_with_equal_ids(spark):
    rows = token_files.token_file_index(documents(spark, ["a", "b c", "a", "d"], [None, 5, 5, 5]), BYTE).collect()
    assert [r["doc_id"] for r in sorted(rows, key=lambda r: r["start"])] == [None, 5, 5, 5]
    assert sum(r["n_tokens"] for r in rows) == max(r["start"] + r["n_tokens"] for r in rows)
