"""Allow or block URLs: by rules where one fits, else by a trained classifier.

A rule names a host and the beginning of a path; it fits that host and all its
subdomains.  The longest fitting rule decides.  For other URLs, logistic
regression on hashed character n-grams of host and path gives the verdict.  It
is trained on a small table of labelled URLs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 16
SIZES = (3, 4, 5)
MAX_LABELLED = 20_000

#: ``(verdict, host, path)``.
Rule = tuple[str, str, str]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct ``(rule, verdict)`` of the longest fitting rule, null if none fits.

    Among rules of equal length the one with the longer host wins.
    """
    fitting = [
        F.when(
            ((host == h) | F.endswith(host, F.lit("." + h))) & F.startswith(path, F.lit(p)),
            F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, h, p in sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1])))
    ]
    return F.coalesce(*fitting)


def features(host: str, path: str) -> np.ndarray:
    """Distinct buckets of the n-grams of host and path, told apart by a leading mark."""
    found = set()
    for mark, text in (("h", f"^{host}$"), ("p", f"^{path}$")):
        for n in SIZES:
            found.update(zlib.crc32((mark + text[i : i + n]).encode("utf-8", "replace")) % FEATURES for i in range(max(1, len(text) - n + 1)))
    return np.array(sorted(found), dtype=np.int64)


def train(urls: Sequence[tuple[str, str, bool]], passes: int = 6, rate: float = 0.5, decay: float = 1e-5) -> np.ndarray:
    """Weights, bias last, from ``(host, path, allowed)``; the same rows give the same weights."""
    weights = np.zeros(FEATURES + 1)
    squares = np.full(FEATURES + 1, 1e-6)
    rows = [(np.append(features(h, p), FEATURES), float(a)) for h, p, a in urls]
    order = np.random.default_rng(3)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, allowed = rows[i]
            margin = weights[at].sum() / np.sqrt(len(at))
            slope = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - allowed) / np.sqrt(len(at)) + decay * weights[at]
            squares[at] += slope**2
            weights[at] -= rate * slope / np.sqrt(squares[at])
    return weights


def allow_probability(host: Column, path: Column, weights: np.ndarray) -> Column:
    """The classifier's probability that a URL is to be allowed."""

    @F.pandas_udf("double")
    def score(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in parts:
            margins = []
            for h, p in zip(hosts, paths):
                at = np.append(features(h, p), FEATURES)
                margins.append(weights[at].sum() / np.sqrt(len(at)))
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(margins), -30, 30))), dtype=float)

    return score(host, path)


def labelled_by_rules(pages: DataFrame, rules: Sequence[Rule], max_labelled: int = MAX_LABELLED) -> list[tuple[str, str, bool]]:
    """A small labelled table from the URLs that a rule decides: at most about ``max_labelled`` rows."""
    host, path = host_and_path(F.col("url"))
    judged = pages.select(host.alias("host"), path.alias("path")).distinct()
    judged = judged.withColumn("found", rule_for(F.col("host"), F.col("path"), rules)).filter("found IS NOT NULL")
    n = judged.count()
    if n > max_labelled:
        judged = judged.filter(F.pmod(F.xxhash64("host", "path"), F.lit(n)) < max_labelled)
    rows = judged.select("host", "path", F.col("found.verdict") == "allow").collect()
    return sorted((r[0], r[1], r[2]) for r in rows)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], labelled: Sequence[tuple[str, str, bool]]) -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)``, one row per row of ``pages``.

    ``rule`` is the deciding rule's host and path, null where the classifier
    decided; ``score`` is the classifier's probability of ``allow``.  Without
    labelled URLs every score is 0.5 and the classifier allows.
    """
    host, path = host_and_path(F.col("url"))
    score = allow_probability(F.col("host"), F.col("path"), train(labelled))
    return (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .select("page_id", "host", "path", rule_for(F.col("host"), F.col("path"), rules).alias("found"), score.alias("score"))
        .select(
            "page_id",
            "host",
            "path",
            F.col("found.rule").alias("rule"),
            F.coalesce(F.col("found.verdict"), F.when(F.col("score") >= 0.5, "allow").otherwise("block")).alias("verdict"),
            "score",
        )
    )
