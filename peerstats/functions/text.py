"""Regular-expression helpers and the strict number rule.

Spark evaluates Java regular expressions.  The character classes below are
the Java spellings of the POSIX classes the report's cleaning relied on:
``[[:punct:]]`` is ``\\p{P}`` (symbols such as ``$`` and ``+`` are not
punctuation), ``[[:blank:]]`` is a space separator or a tab, and
``[[:alpha:]]`` is any Unicode alphabetic character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character classes (Java regex syntax).
BLANK = r"[\p{Zs}\t]"
ALPHA = r"\p{IsAlphabetic}"
PUNCT = r"\p{P}"
WHITE_SPACE = r"\p{IsWhite_Space}"

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = r"[ \t\n\x0B\f\r]"
# An optionally signed decimal with ASCII digits, optional fraction and
# exponent, surrounded by optional ASCII white space.  Group 1 is the number.
DECIMAL = r"\A" + ASCII_SPACE + r"*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)" + ASCII_SPACE + r"*\z"


def remove_all(col: Column, pattern: str) -> Column:
    """Delete every match of ``pattern``."""
    return F.regexp_replace(col, pattern, "")



def _escape_replacement(text: str) -> str:
    return text.replace("\\", "\\\\").replace("$", "\\$")


def replace_first(col: Column, pattern: str, replacement: str) -> Column:
    """Replace only the leftmost match of ``pattern`` by literal ``replacement``.

    ``regexp_replace`` always replaces every match, so the text before the
    first match is captured lazily from the start of the value and put back.
    """
    anchored = r"\A((?s:.*?))(?:" + pattern + ")"
    return F.regexp_replace(col, anchored, "$1" + _escape_replacement(replacement))


def remove_first(col: Column, pattern: str) -> Column:
    """Delete only the leftmost match of ``pattern``."""
    return replace_first(col, pattern, "")


def remove_first_char(col: Column, char: str) -> Column:
    """Delete the first occurrence of one literal character.

    Expressed as a negated class prefix so that the value is referenced once
    and no lazy quantifier is needed.
    """
    escaped = "\\" + char if not char.isalnum() else char
    return F.regexp_replace(col, r"\A([^" + escaped + r"]*)" + escaped, "$1")


def blank_single_char(col: Column) -> Column:
    """Make a value that is exactly one character long empty."""
    return F.regexp_replace(col, r"(?s)\A.\z", "")


def remove_trailing_space(col: Column) -> Column:
    """Delete one white-space character at the very end, if there is one."""
    return F.regexp_replace(col, WHITE_SPACE + r"\z", "")


def parse_decimal(col: Column) -> Column:
    """Strict text-to-double: a trimmed, optionally signed ASCII decimal.

    Anything else (words, thousands separators, hexadecimal, ``NaN``,
    ``Inf``, empty text, null) gives null.  The value is referenced once: the
    number is extracted by the pattern and cast, and a failed match extracts
    the empty string, which ``try_cast`` turns into null.
    """
    return F.regexp_extract(col, DECIMAL, 1).try_cast("double")



def trim_white_space(col: Column) -> Column:
    """Remove leading and trailing white space (any Unicode white space)."""
    return F.regexp_replace(col, r"^" + WHITE_SPACE + r"+|" + WHITE_SPACE + r"+$", "")
