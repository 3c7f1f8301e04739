"""The report's three money cleaners.

They disagree on purpose and are kept apart: the rent rule keeps commas (so
``1,200`` is lost) and fuses ``800 or 900`` into 800900; the pay rule strips
the decimal point and the sign; the fee rule keeps decimals and sign but
removes only one comma.  Each is one chain of JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from peerstats.functions.text import (
    ALPHA,
    BLANK,
    PUNCT,
    blank_single_char,
    parse_decimal,
    remove_all,
    remove_first_char,
)


def rent_amount(col: Column) -> Column:
    """Monthly rent typed as free text, cleaned the way the survey report did.

    In order: delete every ``$``; delete the first ``/``; delete every blank
    (space, tab, Unicode space separator); delete every alphabetic
    character; empty a one-character remainder; parse strictly.
    """
    text = remove_all(col, r"\$")
    text = remove_first_char(text, "/")
    text = remove_all(text, BLANK)
    text = remove_all(text, ALPHA)
    text = blank_single_char(text)
    return parse_decimal(text)


def pay_amount(col: Column) -> Column:
    """Overall pay: delete all punctuation, then every ``$``; parse strictly."""
    return parse_decimal(remove_all(remove_all(col, PUNCT), r"\$"))


def fee_text_present(col: Column) -> Column:
    """A fee was reported: neither null nor exactly ``n/a``."""
    return col.isNotNull() & (col != F.lit("n/a"))


def fee_amount(col: Column) -> Column:
    """Reported fee: delete the first ``$`` and the first ``,``; parse strictly.

    ``n/a`` and null give null, as does anything that is not a plain number
    afterwards (``waived``, ``NaN``, ``$1,000,000``, ``1,050 per semester``).
    """
    return parse_decimal(remove_first_char(remove_first_char(col, "$"), ","))


def ratio_value(col: Column) -> Column:
    """Living-wage ratio text to a number: null for ``n/a``, words and NaN."""
    return parse_decimal(col)
