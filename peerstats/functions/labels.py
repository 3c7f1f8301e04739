"""Cohort label tidying for the survey's stipend-term and status answers."""

from __future__ import annotations

from pyspark.sql import Column

from peerstats.functions.text import remove_first, remove_trailing_space


def term_label(col: Column) -> Column:
    """``12 month stipend.`` -> ``12 month``.

    Deletes the first ``stipend`` together with the one character after it
    (nothing when no character follows), then one trailing white-space
    character.  Case-sensitive.
    """
    return remove_trailing_space(remove_first(col, r"stipend(?s:.)"))


def degree_label(col: Column) -> Column:
    """``Doctoral student`` -> ``Doctoral``: first ``student``, then one trailing space."""
    return remove_trailing_space(remove_first(col, "student"))
