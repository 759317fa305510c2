"""Research areas of conference papers.

A conference paper's area is the taxonomy area whose venue equals its
booktitle exactly (case, spaces and Unicode form all count), else
``UNKNOWN`` -- also for a null booktitle. The taxonomy is a small lookup
table; it is checked once (no venue twice, bounded size) and then applied
as a map lookup inside the scan's projection, so tagging never needs a
join or a shuffle. A taxonomy beyond the size bound is applied with a
regular equi-join instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The area given to a paper whose booktitle is in no taxonomy list.
UNKNOWN = "UNKNOWN"
# The areas between which the overlap report has a row for each pair, in its order.
REPORTED_AREAS = ["Database", "ML-AI", "Systems", "Theory"]
# Every value an area column may legally hold.
VALID_AREAS = ["Database", "Theory", "Systems", "ML-AI", "UNKNOWN"]

# Largest taxonomy applied as an in-plan lookup; larger ones are joined.
MAX_LOOKUP_ROWS = 10_000


class TaxonomyError(ValueError):
    """The taxonomy cannot be applied (for example a venue listed twice)."""


@dataclass(frozen=True)
class Taxonomy:
    """A checked venue → area lookup.

    ``mapping`` holds the rows when the table is within the lookup bound;
    otherwise it is None and ``frame`` is joined.
    """

    frame: DataFrame
    mapping: dict | None

    @classmethod
    def of(cls, venue_areas: DataFrame, max_lookup_rows: int = MAX_LOOKUP_ROWS) -> "Taxonomy":
        tax = venue_areas.select(F.col("venue"), F.col("area"))
        # At most max_lookup_rows + 1 rows ever reach the driver: enough to tell
        # whether the table fits an in-plan lookup.
        rows = tax.limit(max_lookup_rows + 1).collect()
        if len(rows) <= max_lookup_rows:
            venues = [r["venue"] for r in rows]
            if len(set(venues)) != len(venues):
                raise TaxonomyError("the taxonomy lists a venue more than once")
            return cls(tax, {r["venue"]: r["area"] for r in rows if r["venue"] is not None})
        if tax.groupBy("venue").count().where(F.col("count") > 1).limit(1).count():
            raise TaxonomyError("the taxonomy lists a venue more than once")
        return cls(tax, None)

    def venues_of(self, area: str) -> list[str] | None:
        """Venues of one area, for a filter Parquet can push down; None when joined."""
        if self.mapping is None:
            return None
        return sorted(v for v, a in self.mapping.items() if a == area)

    def lookup(self, venue: Column) -> Column:
        """The taxonomy area of ``venue`` or null; only valid for an in-plan lookup."""
        if self.mapping is None:
            raise TaxonomyError("taxonomy too large for an in-plan lookup")
        if not self.mapping:
            return F.lit(None).cast("string")
        pairs = []
        for v, a in sorted(self.mapping.items()):
            pairs += [F.lit(v), F.lit(a)]
        return F.element_at(F.create_map(*pairs), venue)


def with_area(df: DataFrame, taxonomy: Taxonomy | None, venue_col: str = "booktitle", out: str = "area") -> DataFrame:
    """``df`` with column ``out`` set to the taxonomy area of ``venue_col``, else UNKNOWN.

    With ``taxonomy`` None the rows are already tagged: their ``area``
    column is used as it is.
    """
    if taxonomy is None:
        return df if out == "area" else df.withColumn(out, F.col("area"))
    if taxonomy.mapping is not None:
        return df.withColumn(out, F.coalesce(taxonomy.lookup(F.col(venue_col)), F.lit(UNKNOWN)))
    tax = taxonomy.frame.select(F.col("venue").alias("__venue"), F.col("area").alias("__area"))
    joined = df.join(tax, df[venue_col] == tax["__venue"], "left")
    return joined.withColumn(out, F.coalesce(F.col("__area"), F.lit(UNKNOWN))).drop("__venue", "__area")


def in_area(df: DataFrame, taxonomy: Taxonomy | None, area: str, venue_col: str = "booktitle") -> DataFrame:
    """Rows of ``df`` whose venue maps to ``area``.

    For a known area this is ``venue IN (...)``, which Parquet pushes into
    the scan and uses to skip row groups.
    """
    if taxonomy is None:
        return df.where(F.col("area") == area)
    venues = taxonomy.venues_of(area)
    if venues is not None and area != UNKNOWN:
        return df.where(F.col(venue_col).isin(venues))
    return with_area(df, taxonomy, venue_col, "__a").where(F.col("__a") == area).drop("__a")
