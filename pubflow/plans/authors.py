"""Author jobs: output per author, cohorts, rankings and name variants.

All author aggregations group by the exact name string; Spark combines
the counts map-side, so a prolific name adds one partial row per task to
the shuffle however many papers it has.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubflow.functions.areas import Taxonomy, with_area
from pubflow.functions.names import distinct_names
from pubflow.operators.ranking import top_k, top_k_per_group
from pubflow.plans.papers import ARTICLE, INPROCEEDINGS, explode_authors, papers
from pubflow.plans.sqlparts import CONF_CTE, PAPERS_CTE


def paper_authorships(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """``pubkey, kind, year, decade, author`` per paper and distinct non-empty name."""
    return explode_authors(papers(articles, inproceedings), ["pubkey", "kind", "year", "decade"])


def kind_counts_of(authorships: DataFrame) -> DataFrame:
    """Journal, conference and total papers per author from an authorship relation with ``kind``."""
    return authorships.groupBy("author").agg(
        F.count_if(F.col("kind") == ARTICLE).alias("journal_papers"),
        F.count_if(F.col("kind") == INPROCEEDINGS).alias("conference_papers"),
        F.count(F.lit(1)).alias("papers"),
    )


def author_kind_counts(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Journal and conference papers per author, zeros kept."""
    return kind_counts_of(paper_authorships(articles, inproceedings))


AUTHOR_KIND_COUNTS_SQL = "WITH" + PAPERS_CTE + """
SELECT author, count(*) FILTER (WHERE kind = 'article') AS journal_papers,
       count(*) FILTER (WHERE kind = 'inproceedings') AS conference_papers, count(*) AS papers
FROM authorship GROUP BY 1
"""


def count_journal_leaning(kind_counts: DataFrame) -> DataFrame:
    """One row: authors with strictly more journal than conference papers."""
    return kind_counts.agg(F.count_if(F.col("journal_papers") > F.col("conference_papers")).alias("authors"))


def journal_leaning_authors(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """One row: authors with strictly more journal than conference papers.

    One grouping with two conditional counts replaces joining two count
    tables; authors with journal papers only are counted.
    """
    return count_journal_leaning(author_kind_counts(articles, inproceedings))


# Written in join form (journal counts left-joined to conference counts) to check the single grouping.
JOURNAL_LEANING_AUTHORS_SQL = "WITH" + PAPERS_CTE + """,
j AS (SELECT author, count(*) AS n FROM authorship WHERE kind = 'article' GROUP BY 1),
c AS (SELECT author, count(*) AS n FROM authorship WHERE kind = 'inproceedings' GROUP BY 1)
SELECT count(*) AS authors FROM j LEFT JOIN c ON j.author = c.author WHERE j.n > coalesce(c.n, 0)
"""


def cohort_totals_of(authorships: DataFrame, area: str = "Database", since: int = 2000) -> DataFrame:
    """Cohort totals from an authorship relation with ``kind``, ``area`` and ``year``.

    The cohort is every author of a conference row with ``area``; each
    member's papers are their rows with ``year >= since``, zeros kept.
    """
    in_cohort = (F.col("kind") == INPROCEEDINGS) & (F.col("area") == area)
    totals = authorships.groupBy("author").agg(
        F.bool_or(in_cohort).alias("member"),
        F.count_if(F.col("year") >= since).alias("papers"),
    )
    return totals.where("member").select("author", "papers")


def cohort_totals(articles: DataFrame, inproceedings: DataFrame, taxonomy: Taxonomy | None, area: str = "Database", since: int = 2000) -> DataFrame:
    """Every author of a conference paper in ``area`` with their papers since ``since``, zeros kept."""
    p = papers(articles, inproceedings, with_stored_area=taxonomy is None)
    p = with_area(p, taxonomy, "venue", "area")
    return cohort_totals_of(explode_authors(p, ["kind", "area", "year"]), area, since)


# Written in the join form: cohort left-joined to the full outer join of per-kind totals.
COHORT_TOTALS_SQL = "WITH" + PAPERS_CTE + "," + CONF_CTE + """,
cohort AS (SELECT DISTINCT author FROM conf_authorship WHERE area = 'Database'),
j AS (SELECT author, count(*) AS n FROM authorship WHERE kind = 'article' AND year >= 2000 GROUP BY 1),
c AS (SELECT author, count(*) AS n FROM authorship WHERE kind = 'inproceedings' AND year >= 2000 GROUP BY 1),
t AS (SELECT coalesce(j.author, c.author) AS author, coalesce(j.n, 0) + coalesce(c.n, 0) AS n
      FROM j FULL OUTER JOIN c ON j.author = c.author)
SELECT cohort.author, coalesce(t.n, 0) AS papers FROM cohort LEFT JOIN t ON cohort.author = t.author
"""


def top_cohort_authors(articles: DataFrame, inproceedings: DataFrame, taxonomy: Taxonomy | None, area: str = "Database", since: int = 2000, k: int = 5) -> DataFrame:
    """The ``k`` cohort members with most papers since ``since``; ties by name."""
    totals = cohort_totals(articles, inproceedings, taxonomy, area, since)
    return top_k(totals, [F.col("papers").desc(), F.col("author").asc()], k)


TOP_COHORT_AUTHORS_SQL = "SELECT * FROM (" + COHORT_TOTALS_SQL + ") ORDER BY papers DESC, author LIMIT 5"


def author_census(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Distinct authors in each collection and in either."""
    au = paper_authorships(articles, inproceedings)
    per = au.groupBy("author").agg(
        F.bool_or(F.col("kind") == ARTICLE).alias("a"), F.bool_or(F.col("kind") == INPROCEEDINGS).alias("i")
    )
    row = per.agg(F.count_if("a").alias(ARTICLE), F.count_if("i").alias(INPROCEEDINGS), F.count(F.lit(1)).alias("all"))
    return row.select(F.explode(F.array(
        F.struct(F.lit(ARTICLE).alias("scope"), F.col(ARTICLE).alias("authors")),
        F.struct(F.lit(INPROCEEDINGS).alias("scope"), F.col(INPROCEEDINGS).alias("authors")),
        F.struct(F.lit("all").alias("scope"), F.col("all").alias("authors")),
    )).alias("r")).select("r.scope", "r.authors")


AUTHOR_CENSUS_SQL = "WITH" + PAPERS_CTE + """
SELECT 'article' AS scope, count(DISTINCT author) AS authors FROM authorship WHERE kind = 'article'
UNION ALL SELECT 'inproceedings', count(DISTINCT author) FROM authorship WHERE kind = 'inproceedings'
UNION ALL SELECT 'all', count(DISTINCT author) FROM authorship
"""


def top_authors_per_decade(articles: DataFrame, inproceedings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most prolific authors of each decade over both kinds, ranked 1..k."""
    au = paper_authorships(articles, inproceedings).where(F.col("decade").isNotNull())
    counts = au.groupBy("decade", "author").agg(F.count(F.lit(1)).alias("papers"))
    ranked = top_k_per_group(counts, ["decade"], [F.col("papers").desc(), F.col("author").asc()], k)
    return ranked.select("decade", "author", "papers", F.col("rank").cast("int").alias("rank"))


TOP_AUTHORS_PER_DECADE_SQL = "WITH" + PAPERS_CTE + """
SELECT * FROM (
  SELECT decade, author, papers, CAST(row_number() OVER (PARTITION BY decade ORDER BY papers DESC, author) AS INTEGER) AS rank
  FROM (SELECT decade, author, count(*) AS papers FROM authorship WHERE decade IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 10
"""


def fold_name(name: str | None) -> str | None:
    """Unicode NFC, full case folding, white space runs made one space, ends trimmed."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFC", name).casefold().split())


@F.pandas_udf(T.StringType())
def folded_name(names: pd.Series) -> pd.Series:
    """Vectorised ``fold_name`` (Spark has no Unicode normalisation or full case folding)."""
    return names.map(fold_name)


def author_name_variants(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Exact names whose folded form is shared with another exact name, with their papers.

    Names are counted first, so the folding runs once per distinct name,
    and only names whose folded form has more than one spelling are kept.
    """
    au = paper_authorships(articles, inproceedings)
    counts = au.groupBy("author").agg(F.count(F.lit(1)).alias("papers"))
    folded = counts.withColumn("folded", folded_name(F.col("author")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return folded.withColumn("spellings", spellings).where(F.col("spellings") > 1).select("folded", "author", "papers")


def common_names(authorships: DataFrame) -> DataFrame:
    """``author, common`` of every name that is not the common one of its author.

    Names with one folded form are one author, whose common name is the one most
    papers list, the least of several. ``authorships`` has a row per paper and name.
    """
    counts = authorships.groupBy("author").agg(F.count(F.lit(1)).alias("papers")).withColumn("folded", folded_name(F.col("author")))
    best = counts.groupBy("folded").agg(F.min(F.struct(-F.col("papers"), "author")).alias("best")).select("folded", F.col("best.author").alias("common"))
    return counts.join(best, "folded").where(F.col("author") != F.col("common")).select("author", "common")


def unify_author_names(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Every paper's author list with one name per author: ``pubkey, kind, authors``.

    Order is kept, and later repeats that the common names bring are dropped. Only
    names to be replaced travel to their papers; other lists stay as they are.
    """
    p = papers(articles, inproceedings).select("pubkey", "kind", distinct_names(F.col("authors")).alias("authors"))
    written = explode_authors(p, ["pubkey", "kind"])
    replaced = written.join(common_names(written), "author").groupBy("pubkey", "kind").agg(
        F.map_from_entries(F.collect_list(F.struct("author", "common"))).alias("names")
    )
    renamed = F.array_distinct(F.transform("authors", lambda name: F.coalesce(F.element_at("names", name), name)))
    return p.join(replaced, ["pubkey", "kind"], "left").select(
        "pubkey", "kind", F.when(F.col("names").isNull(), F.col("authors")).otherwise(renamed).alias("authors")
    )


def author_careers(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Per author with a dated paper: first and last decade, active decades and papers per active decade.

    ``active_decades`` counts decades with at least one dated paper;
    ``span_decades`` is the number of decades from first to last inclusive.
    """
    au = paper_authorships(articles, inproceedings).where(F.col("decade").isNotNull())
    per_decade = au.groupBy("author", "decade").agg(F.count(F.lit(1)).alias("n"))
    out = per_decade.groupBy("author").agg(
        F.min("decade").alias("first_decade"),
        F.max("decade").alias("last_decade"),
        F.count(F.lit(1)).alias("active_decades"),
        F.sum("n").alias("dated_papers"),
    )
    return out.select(
        "author", "first_decade", "last_decade",
        ((F.col("last_decade") - F.col("first_decade")) / 10 + 1).cast("int").alias("span_decades"),
        "active_decades", "dated_papers",
        (F.col("dated_papers") / F.col("active_decades")).alias("papers_per_active_decade"),
    )


AUTHOR_CAREERS_SQL = "WITH" + PAPERS_CTE + """,
d AS (SELECT author, decade, count(*) AS n FROM authorship WHERE decade IS NOT NULL GROUP BY 1, 2)
SELECT author, min(decade) AS first_decade, max(decade) AS last_decade,
       CAST((max(decade) - min(decade)) / 10 + 1 AS INTEGER) AS span_decades,
       count(*) AS active_decades, sum(n) AS dated_papers, sum(n) / count(*) AS papers_per_active_decade
FROM d GROUP BY 1
"""
