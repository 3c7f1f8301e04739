"""Small tables that the tests of this folder share."""

import random

#: Columns whose names clash with names that operators use themselves.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, fp string, number string"
SYLLABLES = "ba de fi go lu ma ne ro si tu va we xi zo".split()


def sentence(seed: int, n_words: int) -> str:
    """Made-up words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n_words))


def documents(spark, texts, ids=None):
    """One row per text, ids counting from 0 unless given."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, None, "s", len(t or ""), "x", "x", "x") for i, t in zip(ids, texts)]
    return spark.createDataFrame(rows, COLUMNS)


#: Odd texts made up for the tests: null, empty, blank, odd spacing, long, repeated, other scripts.
ODD_TEXTS = [
    None, "", "  ", "\n\t", "a", "a", "foo  bar\n\n baz ", " x", "don't  STOP", "<|endoftext|> and text", "\x1cx\x1d y",
    "é́ İ Σς ﬁ", "中文 文本。", "🙂🙂 ok", "0" * 3000, "long " * 20_000, "nospace" * 3000, "a\nb\nc", "tab\tand\r\nline",
]
