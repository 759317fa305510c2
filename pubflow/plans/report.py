"""The whole report in one run.

Counts both collections, tags the conference papers once (written to a
new folder), then answers the seven author and decade questions on the
tagged table. The authorship relation of both kinds (paper, kind, area,
year, decade, author) is written once too, so the author questions read
one narrow table instead of exploding author lists again for each
answer. The result is one long table ``query, key, value`` with the key
and value columns of each answer row as JSON objects, so every answer
fits one schema.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubflow.functions.areas import UNKNOWN, Taxonomy
from pubflow.operators.ranking import top_k
from pubflow.plans import areas, authors, catalog, collaboration, decades
from pubflow.plans.ingest import write_ingest
from pubflow.plans.papers import ARTICLE, INPROCEEDINGS, explode_authors, papers
from pubflow.sources.tables import INPROC_SCHEMA
from pubflow.sources.writers import write_new_table
from pubflow.sources.xml_files import read_xml_lines

# Answer name → (key columns, value columns).
REPORT_SHAPES = {
    "publication_counts": (["kind"], ["papers"]),
    "papers_per_area": (["area"], ["papers"]),
    "top_authors_in_area": (["author"], ["papers"]),
    "authors_in_two_areas": ([], ["authors"]),
    "journal_leaning_authors": ([], ["authors"]),
    "top_cohort_authors": (["author"], ["papers"]),
    "papers_per_decade": (["kind", "decade"], ["papers"]),
    "avg_collaborators": (["decade", "area"], ["avg_collaborators"]),
}


def _long(name: str, df: DataFrame) -> DataFrame:
    keys, values = REPORT_SHAPES[name]
    key = F.to_json(F.struct(*keys)) if keys else F.lit("{}")
    return df.select(F.lit(name).alias("query"), key.alias("key"), F.to_json(F.struct(*values)).alias("value"))


def report_authorships(articles: DataFrame, tagged: DataFrame) -> DataFrame:
    """``pubkey, kind, area, year, decade, author`` for both kinds; area is null for journal papers."""
    p = papers(articles, tagged, with_stored_area=True)
    return explode_authors(p, ["pubkey", "kind", "area", "year", "decade"])


def answers(articles: DataFrame, tagged: DataFrame, authorships: DataFrame) -> dict[str, DataFrame]:
    """The report's answers over a tagged conference table and its written authorship relation."""
    conf = authorships.where(F.col("kind") == INPROCEEDINGS)
    members = conf.where((F.col("area") != UNKNOWN) & F.col("decade").isNotNull()).select(
        "author", "decade", "area").distinct()
    counts = collaboration.collaborator_counts(articles, tagged)
    avg = (
        members.join(counts, ["author", "decade"], "inner")
        .groupBy("decade", "area").agg(F.avg("collaborators").alias("avg_collaborators"))
        .orderBy("decade", "area").limit(22)
    )
    return {
        "publication_counts": catalog.publication_counts(articles, tagged),
        "papers_per_area": areas.papers_per_area(tagged, None),
        "top_authors_in_area": areas.rank_authors(conf.where(F.col("area") == "Database"), 20),
        "authors_in_two_areas": areas.count_with_n_areas(areas.area_sets_of(conf), 2),
        "journal_leaning_authors": authors.count_journal_leaning(authors.kind_counts_of(authorships)),
        "top_cohort_authors": top_k(
            authors.cohort_totals_of(authorships, "Database", 2000),
            [F.col("papers").desc(), F.col("author").asc()], 5,
        ),
        "papers_per_decade": decades.papers_per_decade(articles, tagged),
        "avg_collaborators": avg,
    }


def stored_answers(articles: DataFrame, inproceedings: DataFrame, taxonomy: Taxonomy, tagged_path: str) -> dict[str, DataFrame]:
    """Tag once into ``tagged_path``, write the authorships beside it, then answer every question."""
    spark = inproceedings.sparkSession
    areas.write_tagged(inproceedings, taxonomy, tagged_path)
    tagged = spark.read.schema(INPROC_SCHEMA).parquet(tagged_path)
    authorships_path = tagged_path.rstrip("/") + "__authorships"
    authorships = report_authorships(articles, tagged)
    write_new_table(authorships, authorships_path)
    return answers(articles, tagged, spark.read.schema(authorships.schema).parquet(authorships_path))


def run_report(articles: DataFrame, inproceedings: DataFrame, taxonomy: Taxonomy, tagged_path: str) -> DataFrame:
    """Every answer as rows ``query, key, value``, the last two as JSON objects."""
    found = stored_answers(articles, inproceedings, taxonomy, tagged_path)
    return reduce(DataFrame.unionByName, [_long(name, df) for name, df in found.items()])


def _typed(name: str, df: DataFrame) -> DataFrame:
    keys, (value,) = REPORT_SHAPES[name]
    item = [k for k in keys if k != "decade"]
    return df.select(
        F.lit(name).alias("query"),
        (F.col(item[0]) if item else F.lit(None)).cast("string").alias("item"),
        (F.col("decade") if "decade" in keys else F.lit(None)).cast("int").alias("decade"),
        F.col(value).cast("double").alias("value"),
    )


def collections_of(publications: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A publication table as the two stored collections, journal papers first; years become text."""
    stored = [F.col("pubkey").alias("_id"), "title", "authors"]
    year = F.col("year").cast("string").alias("year")
    return (
        publications.where(F.col("kind") == ARTICLE).select(*stored, F.col("venue").alias("journal"), year),
        publications.where(F.col("kind") == INPROCEEDINGS).select(
            *stored, F.col("venue").alias("booktitle"), year, F.lit(None).cast("string").alias("area")
        ),
    )


def report_from_xml(spark: SparkSession, source: str, taxonomy: Taxonomy, workspace: str) -> DataFrame:
    """From the XML files in ``source`` to every answer, as rows ``query, item, decade, value``.

    ``item`` is the kind, area or author that a row is about. Below the new
    folder ``workspace`` the run leaves the publication table
    (``publications``, by kind), the records that could not be loaded
    (``quarantine``, with file, line and reason) and its working tables.
    """
    at = lambda name: f"{workspace.rstrip('/')}/{name}"
    lines = read_xml_lines(spark, source, at("lines"))
    write_ingest(lines, at("publications"), at("quarantine"), at("records"))
    articles, inproceedings = collections_of(catalog.read_publications(spark, at("publications")))
    found = stored_answers(articles, inproceedings, taxonomy, at("tagged"))
    return reduce(DataFrame.unionByName, [_typed(name, df) for name, df in found.items()])
