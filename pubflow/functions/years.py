"""Reading the stored year strings.

Years are stored as text and may be padded (``' 2004'``) or not numbers
(``'n/a'``, ``'19xx'``, ``'MMXII'``). A year is readable when, after
removing leading and trailing spaces, it is one to nine ASCII digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One to nine ASCII digits and nothing else; \z so a trailing newline never matches.
YEAR_DIGITS = r"^[0-9]{1,9}\z"


def parse_year(text: Column) -> Column:
    """The year as an int, or null when the text is not a readable year."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(YEAR_DIGITS), trimmed.cast("int"))


def is_padded_year(text: Column) -> Column:
    """True when the year reads only after removing surrounding spaces."""
    return (~text.rlike(YEAR_DIGITS)) & F.trim(text).rlike(YEAR_DIGITS)


def is_bad_year(text: Column) -> Column:
    """True for a stored year that is present but unreadable."""
    return text.isNotNull() & ~F.trim(text).rlike(YEAR_DIGITS)


def decade_of(year: Column) -> Column:
    """floor(year / 10) * 10 as an int; null for a null year."""
    return (F.floor(year / 10) * 10).cast("int")
