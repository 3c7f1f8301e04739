"""Ordered keyword rules that map free-text department names to subjects.

A department is lower-cased and then passes the rules in order, each rule
seeing the previous result.  A keyword rule replaces the whole value by its
label when the keyword occurs anywhere in it, inside words too (so
``geophysics`` becomes ``physics`` and ``miscellaneous`` becomes
``biology``).  The one pattern rule keeps the text after its match, so
``pharmacology`` becomes ``pharmacycology``.

``subject_column`` compiles a rule list into a single CASE expression over
``contains`` tests instead of one regular expression per rule: once a
keyword has matched, the value is a known constant, so the effect of every
later rule on it is worked out here, in Python, when the expression is
built.  ``subject_column_sequential`` is the literal rule-by-rule fold, kept
as the specification the fast form is tested against.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Sequence, Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerstats.functions.text import replace_first


@dataclass(frozen=True)
class Keyword:
    """Replace the whole value by ``label`` when it contains ``keyword``."""

    keyword: str
    label: str


@dataclass(frozen=True)
class Pattern:
    """Replace the leftmost match of ``regex`` (Java and Python syntax) by ``label``."""

    regex: str
    label: str


Rule = Union[Keyword, Pattern]

# The report's 22 department rules, in the order they are applied.  Rule 8 is
# a pattern: everything from the start through the last "pharm" and any
# following "a"s becomes "pharmacy"; the rest of the text stays.
DEPARTMENT_RULES: tuple[Rule, ...] = (
    Keyword("biology", "biology"),
    Keyword("genetics", "biology"),
    Keyword("cell", "biology"),
    Keyword("neuro", "neuro"),
    Keyword("aero", "aerospace"),
    Keyword("space", "aerospace"),
    Keyword("health", "health"),
    Pattern(r"(?s)\A.*pharma*", "pharmacy"),
    Keyword("chemistry", "chemistry"),
    Keyword("computer", "computer science"),
    Keyword("psych", "psychology"),
    Keyword("communication", "communication"),
    Keyword("physics", "physics"),
    Keyword("agri", "agriculture"),
    Keyword("plant", "agriculture"),
    Keyword("crop", "agriculture"),
    Keyword("soil", "agriculture"),
    Keyword("business", "business"),
    Keyword("crimin", "criminology"),
    Keyword("earth", "geoscience"),
    Keyword("geo", "geoscience"),
    Keyword("english", "english"),
)

# The fee analysis used the same rules with the wider first keyword "biol".
DEPARTMENT_RULES_BROAD: tuple[Rule, ...] = (Keyword("biol", "biology"),) + DEPARTMENT_RULES[1:]


def apply_rules_to_text(text: str | None, rules: Sequence[Rule]) -> str | None:
    """Apply ``rules`` in order to one Python string (used for constants and tests)."""
    if text is None:
        return None
    for rule in rules:
        if isinstance(rule, Keyword):
            if rule.keyword in text:
                text = rule.label
        else:
            text = re.sub(rule.regex, lambda _m, label=rule.label: label, text, count=1)
    return text


def add_subject_column(df: DataFrame, source: str, output: str, rules: Sequence[Rule] = DEPARTMENT_RULES) -> DataFrame:
    """Add ``output``: ``source`` lower-cased and mapped through ``rules``.

    The value after each pattern rule is materialised as a helper column so
    that the many ``contains`` tests that follow read it instead of
    re-evaluating the rewrite; Catalyst keeps such a non-trivial expression
    in its own projection rather than inlining it into every reference.
    """
    helpers: list[str] = []
    stage = f"__{output}_stage0"
    df = df.withColumn(stage, F.lower(F.col(source)))
    helpers.append(stage)
    cases: list[tuple[str, list[tuple[str, str]]]] = []
    current: list[tuple[str, str]] = []
    for i, rule in enumerate(rules):
        if isinstance(rule, Keyword):
            # A value that first matches here becomes this constant after all
            # later rules have seen it.
            current.append((rule.keyword, apply_rules_to_text(rule.label, rules[i + 1:])))
        else:
            cases.append((stage, current))
            current = []
            next_stage = f"__{output}_stage{len(helpers)}"
            df = df.withColumn(next_stage, replace_first(F.col(stage), rule.regex, rule.label))
            helpers.append(next_stage)
            stage = next_stage
    cases.append((stage, current))
    expr: Column = F.col(stage)
    for stage_name, tests in reversed(cases):
        if not tests:
            continue
        chain = None
        for keyword, label in tests:
            cond = F.col(stage_name).contains(keyword)
            chain = F.when(cond, F.lit(label)) if chain is None else chain.when(cond, F.lit(label))
        expr = chain.otherwise(expr)
    return df.withColumn(output, expr).drop(*helpers)


def add_subject_column_sequential(
    df: DataFrame, source: str, output: str, rules: Sequence[Rule] = DEPARTMENT_RULES
) -> DataFrame:
    """The rule-by-rule fold: one projection per rule, each reading the last."""
    df = df.withColumn(output, F.lower(F.col(source)))
    for rule in rules:
        cur = F.col(output)
        if isinstance(rule, Keyword):
            df = df.withColumn(output, F.when(cur.contains(rule.keyword), F.lit(rule.label)).otherwise(cur))
        else:
            df = df.withColumn(output, replace_first(cur, rule.regex, rule.label))
    return df
