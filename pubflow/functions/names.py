"""Author names.

An author is the exact name string: no trimming, case folding or Unicode
normalisation. The empty name never counts, and a name listed twice on
one paper counts once for that paper.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(x: Column) -> Column:
    """True for a real name: not null and not the empty string."""
    return x.isNotNull() & (x != F.lit(""))


def distinct_names(authors: Column) -> Column:
    """The list without empty names and later exact copies, order kept."""
    return F.coalesce(F.array_distinct(F.filter(authors, named)), F.array().cast("array<string>"))


def team_size(authors: Column) -> Column:
    """Number of distinct non-empty names on a paper."""
    return F.size(distinct_names(authors))
