"""Catalogue jobs: sizes, venues, years, data quality and keys of the collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubflow.functions.names import distinct_names
from pubflow.functions.years import is_bad_year, is_padded_year
from pubflow.plans.papers import ARTICLE, INPROCEEDINGS, papers
from pubflow.plans.sqlparts import PAPERS_CTE
from pubflow.sources.writers import write_new_table


def publication_counts(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Rows ``(kind, papers)`` for both kinds, 0 for an empty collection."""
    a = articles.agg(F.count(F.lit(1)).alias("papers")).select(F.lit(ARTICLE).alias("kind"), "papers")
    i = inproceedings.agg(F.count(F.lit(1)).alias("papers")).select(F.lit(INPROCEEDINGS).alias("kind"), "papers")
    return a.unionByName(i)


PUBLICATION_COUNTS_SQL = """
SELECT 'article' AS kind, count(*) AS papers FROM article_docs
UNION ALL SELECT 'inproceedings', count(*) FROM inproc_docs
"""


def venue_counts(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Papers per kind and exact venue string; a null venue is its own row."""
    return papers(articles, inproceedings).groupBy("kind", "venue").agg(F.count(F.lit(1)).alias("papers"))


VENUE_COUNTS_SQL = "WITH" + PAPERS_CTE + "SELECT kind, venue, count(*) AS papers FROM papers GROUP BY 1, 2"


def papers_per_year(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Papers per kind and readable year; papers without one are left out."""
    p = papers(articles, inproceedings).where(F.col("year").isNotNull())
    return p.groupBy("kind", "year").agg(F.count(F.lit(1)).alias("papers"))


PAPERS_PER_YEAR_SQL = "WITH" + PAPERS_CTE + """
SELECT kind, year, count(*) AS papers FROM dated WHERE year IS NOT NULL GROUP BY 1, 2
"""


def dated_papers_since(articles: DataFrame, inproceedings: DataFrame, since: int = 2000) -> DataFrame:
    """``pubkey, kind, year`` of papers whose readable year is at least ``since``."""
    p = papers(articles, inproceedings)
    return p.where(F.col("year") >= since).select("pubkey", "kind", "year")


DATED_PAPERS_SINCE_SQL = "WITH" + PAPERS_CTE + "SELECT pubkey, kind, year FROM dated WHERE year >= 2000"


def normalize_years(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Every stored year with its parsed value and decade, null when unreadable."""
    p = papers(articles, inproceedings).where(F.col("year_text").isNotNull())
    return p.select("pubkey", "kind", "year_text", "year", "decade")


NORMALIZE_YEARS_SQL = "WITH" + PAPERS_CTE + """
SELECT pubkey, kind, year_text, year, decade FROM decaded WHERE year_text IS NOT NULL
"""


def clean_author_lists(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Papers whose list holds an empty name or an exact repeat, with the cleaned list."""
    p = papers(articles, inproceedings)
    cleaned = p.select("pubkey", "kind", "authors", distinct_names(F.col("authors")).alias("authors_clean"))
    removed = (F.size("authors") - F.size("authors_clean")).cast("int")
    return cleaned.where(removed > 0).select("pubkey", "kind", "authors_clean", removed.alias("removed"))


def publication_quality(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Defect counts per collection; both rows always appear."""

    def profile(df: DataFrame, kind: str, venue: str) -> DataFrame:
        year = F.col("year")
        return df.agg(
            F.count(F.lit(1)).alias("papers"),
            F.count_if(F.col("title").isNull()).alias("null_title"),
            F.count_if(F.col(venue).isNull()).alias("null_venue"),
            F.count_if(year.isNull()).alias("null_year"),
            F.count_if(is_bad_year(year)).alias("bad_year"),
            F.count_if(is_padded_year(year)).alias("padded_year"),
            F.count_if(F.size("authors") == 0).alias("no_authors"),
            F.count_if(F.array_contains("authors", "")).alias("empty_names"),
            F.count_if(F.size("authors") > 100).alias("long_lists"),
        ).select(F.lit(kind).alias("kind"), "*")

    return profile(articles, ARTICLE, "journal").unionByName(profile(inproceedings, INPROCEEDINGS, "booktitle"))


PUBLICATION_QUALITY_SQL = """
WITH q AS (
  SELECT 'article' AS kind, title, journal AS venue, year, authors FROM article_docs
  UNION ALL SELECT 'inproceedings', title, booktitle, year, authors FROM inproc_docs
), k AS (SELECT * FROM (VALUES ('article'), ('inproceedings')) t(kind))
SELECT k.kind,
  count(q.kind) AS papers,
  count(*) FILTER (WHERE q.kind IS NOT NULL AND title IS NULL) AS null_title,
  count(*) FILTER (WHERE q.kind IS NOT NULL AND venue IS NULL) AS null_venue,
  count(*) FILTER (WHERE q.kind IS NOT NULL AND year IS NULL) AS null_year,
  count(*) FILTER (WHERE year IS NOT NULL AND NOT regexp_full_match(trim(year), '[0-9]{1,9}')) AS bad_year,
  count(*) FILTER (WHERE NOT regexp_full_match(year, '[0-9]{1,9}') AND regexp_full_match(trim(year), '[0-9]{1,9}')) AS padded_year,
  count(*) FILTER (WHERE len(authors) = 0) AS no_authors,
  count(*) FILTER (WHERE list_contains(authors, '')) AS empty_names,
  count(*) FILTER (WHERE len(authors) > 100) AS long_lists
FROM k LEFT JOIN q ON k.kind = q.kind GROUP BY k.kind
"""


def duplicate_pubkeys(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Keys stored in both collections, with the journal and the booktitle."""
    a = articles.select(F.col("_id").alias("pubkey"), "journal")
    i = inproceedings.select(F.col("_id").alias("pubkey"), "booktitle")
    return a.join(i, "pubkey", "inner").select("pubkey", "journal", "booktitle")


DUPLICATE_PUBKEYS_SQL = """
SELECT a._id AS pubkey, a.journal, i.booktitle FROM article_docs a JOIN inproc_docs i ON a._id = i._id
"""


PUBLICATION_COLUMNS = ["pubkey", "kind", "title", "authors", "venue", "year"]

# Declared, so that a publication table without papers can be read too.
PUBLICATION_SCHEMA = "pubkey string, kind string, title string, authors array<string>, venue string, year int"


def read_publications(spark: SparkSession, path: str) -> DataFrame:
    """A stored publication table in its declared column order (Spark reads partition columns last)."""
    return spark.read.schema(PUBLICATION_SCHEMA).parquet(path).select(*PUBLICATION_COLUMNS)


def split_publications(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """All papers of both kinds with ``copies`` = rows sharing the key across kinds.

    Keys are unique within each collection, so a key group holds at most
    one row per kind and the window never meets a hot group.
    """
    p = papers(articles, inproceedings).select(*PUBLICATION_COLUMNS)
    return p.withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy("pubkey")))


def build_publications(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """One typed table of papers whose key occurs in only one collection."""
    return split_publications(articles, inproceedings).where(F.col("copies") == 1).select(*PUBLICATION_COLUMNS)


BUILD_PUBLICATIONS_SQL = "WITH" + PAPERS_CTE + """
SELECT d.pubkey, d.kind, t.title, d.authors, d.venue, d.year
FROM dated d JOIN (
  SELECT _id, 'article' AS kind, title FROM article_docs UNION ALL SELECT _id, 'inproceedings', title FROM inproc_docs
) t ON t._id = d.pubkey AND t.kind = d.kind
WHERE d.pubkey NOT IN (SELECT a._id FROM article_docs a JOIN inproc_docs i ON a._id = i._id)
"""


def write_publications(articles: DataFrame, inproceedings: DataFrame, table_path: str, quarantine_path: str) -> tuple[str, str]:
    """Write the publication table partitioned by kind, and both copies of shared keys to quarantine.

    The key check is the per-key row count of ``split_publications``; the
    split is materialised once in a staging folder beside ``table_path`` so
    the two outputs read it instead of recomputing the union.
    """
    split = split_publications(articles, inproceedings)
    staging = table_path.rstrip("/") + "__staging"
    write_new_table(split, staging, ["copies"])
    spark = articles.sparkSession
    staged = spark.read.schema(split.schema).parquet(staging)
    write_new_table(staged.where(F.col("copies") == 1).select(*PUBLICATION_COLUMNS), table_path, ["kind"])
    write_new_table(staged.where(F.col("copies") > 1).select(*PUBLICATION_COLUMNS), quarantine_path)
    return table_path, quarantine_path
