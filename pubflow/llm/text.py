"""Column helpers that the text operators share.

A word is a longest run of characters other than the space and the control
characters tab to carriage return; every operator counts words this way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def whole(text: Column) -> Column:
    """The text itself, with null read as the empty text."""
    return F.coalesce(text.cast("string"), F.lit(""))


def matches(text: Column, pattern: str) -> Column:
    """How many non-overlapping matches of ``pattern`` the text holds."""
    return F.regexp_count(text, F.lit(pattern))


def chars_in(text: Column, char_class: str) -> Column:
    """How many code points of the text belong to a regular-expression character class."""
    return F.length(text) - F.length(F.regexp_replace(text, f"{char_class}+", ""))


def words(text: Column) -> Column:
    """The words of the text in order; an empty array where there are none."""
    return F.filter(F.split(text, GAP), lambda w: w != "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column used inside a higher-order function's lambda is computed again for
    every element; a lambda's own variable is not.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
