"""The two stored collections seen as one relation of papers.

Journal papers come from ``article_docs`` (kind ``article``, venue =
journal) and conference papers from ``inproc_docs`` (kind
``inproceedings``, venue = booktitle). A key stored in both collections is
two papers here; ``build_publications`` is the job that makes keys unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubflow.functions.areas import Taxonomy, with_area
from pubflow.functions.names import distinct_names
from pubflow.functions.years import decade_of, parse_year

ARTICLE = "article"
INPROCEEDINGS = "inproceedings"


def papers(articles: DataFrame, inproceedings: DataFrame, with_stored_area: bool = False) -> DataFrame:
    """``pubkey, kind, title, authors, venue, year_text, year, decade`` for both kinds.

    ``with_stored_area`` also carries the conference rows' ``area`` (null for journal rows).
    """
    art = articles.select(
        F.col("_id").alias("pubkey"), F.lit(ARTICLE).alias("kind"), "title", "authors",
        F.col("journal").alias("venue"), F.col("year").alias("year_text"),
        *([F.lit(None).cast("string").alias("area")] if with_stored_area else []),
    )
    inp = inproceedings.select(
        F.col("_id").alias("pubkey"), F.lit(INPROCEEDINGS).alias("kind"), "title", "authors",
        F.col("booktitle").alias("venue"), F.col("year").alias("year_text"),
        *(["area"] if with_stored_area else []),
    )
    both = art.unionByName(inp)
    return both.withColumn("year", parse_year(F.col("year_text"))).withColumn("decade", decade_of(F.col("year")))


def conference_papers(inproceedings: DataFrame, taxonomy: Taxonomy | None) -> DataFrame:
    """Conference papers with their taxonomy area (stored area ignored), year and decade.

    With ``taxonomy`` None the stored ``area`` column of an already tagged table is used.
    """
    tagged = ["area"] if taxonomy is None else []
    inp = inproceedings.select(
        F.col("_id").alias("pubkey"), "authors", "booktitle", F.col("year").alias("year_text"), *tagged,
    )
    inp = with_area(inp, taxonomy, "booktitle", "area")
    return inp.withColumn("year", parse_year(F.col("year_text"))).withColumn("decade", decade_of(F.col("year")))


def explode_authors(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per paper row and distinct non-empty name: ``*keep, author``."""
    return df.select(*keep, F.explode(distinct_names(F.col("authors"))).alias("author"))


def authorships(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """One row per paper and distinct non-empty name.

    ``position`` is the 1-based place of the name's first occurrence in the
    stored list, counting every element. Later copies are dropped inside
    the row (``array_position`` finds the first occurrence), so no shuffle
    is needed.
    """
    p = papers(articles, inproceedings)
    exploded = p.select("pubkey", "kind", "authors", F.posexplode("authors").alias("pos", "author"))
    return exploded.where(
        F.col("author").isNotNull() & (F.col("author") != "")
        & (F.array_position("authors", F.col("author")) == F.col("pos") + 1)
    ).select("pubkey", "kind", "author", (F.col("pos") + 1).cast("int").alias("position"))
