"""Decade jobs: papers and team sizes per kind and decade."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pubflow.functions.names import team_size
from pubflow.operators.ranking import top_k_per_group
from pubflow.plans.papers import explode_authors, papers
from pubflow.plans.sqlparts import PAPERS_CTE


def papers_per_decade_all(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Papers per kind and decade over every readable year."""
    p = papers(articles, inproceedings).where(F.col("decade").isNotNull())
    return p.groupBy("kind", "decade").agg(F.count(F.lit(1)).alias("papers"))


PAPERS_PER_DECADE_ALL_SQL = "WITH" + PAPERS_CTE + """
SELECT kind, decade, count(*) AS papers FROM decaded WHERE decade IS NOT NULL GROUP BY 1, 2
"""


def papers_per_decade(articles: DataFrame, inproceedings: DataFrame, since: int = 1950, limit: int = 7) -> DataFrame:
    """Papers per kind and decade from ``since``, the ``limit`` earliest decades of each kind."""
    p = papers(articles, inproceedings).where(F.col("year") >= since)
    counts = p.groupBy("kind", "decade").agg(F.count(F.lit(1)).alias("papers"))
    return top_k_per_group(counts, ["kind"], [F.col("decade").asc()], limit).select("kind", "decade", "papers")


PAPERS_PER_DECADE_SQL = "WITH" + PAPERS_CTE + """
SELECT kind, decade, papers FROM (
  SELECT kind, decade, papers, row_number() OVER (PARTITION BY kind ORDER BY decade) AS rn
  FROM (SELECT kind, decade, count(*) AS papers FROM decaded WHERE year >= 1950 GROUP BY 1, 2)
) WHERE rn <= 7
"""


def team_size_per_decade(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Mean and largest team and solo papers per kind and decade; a team is the distinct names."""
    p = papers(articles, inproceedings).where(F.col("decade").isNotNull())
    p = p.select("kind", "decade", team_size(F.col("authors")).alias("team"))
    return p.groupBy("kind", "decade").agg(
        F.count(F.lit(1)).alias("papers"),
        F.avg("team").alias("avg_team"),
        F.max("team").cast("int").alias("max_team"),
        F.count_if(F.col("team") == 1).alias("solo_papers"),
    )


TEAM_SIZE_PER_DECADE_SQL = "WITH" + PAPERS_CTE + """,
t AS (SELECT kind, decade, len(list_distinct(list_filter(authors, lambda x: x IS NOT NULL AND x <> ''))) AS team
      FROM decaded WHERE decade IS NOT NULL)
SELECT kind, decade, count(*) AS papers, avg(team) AS avg_team, CAST(max(team) AS INTEGER) AS max_team,
       count(*) FILTER (WHERE team = 1) AS solo_papers
FROM t GROUP BY 1, 2
"""


def venue_growth(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Papers per kind, venue and decade, with the change from the venue's previous active decade.

    The window runs over the aggregated (kind, venue, decade) rows, which
    number at most venues x decades, never over papers.
    """
    p = papers(articles, inproceedings).where(F.col("decade").isNotNull() & F.col("venue").isNotNull())
    counts = p.groupBy("kind", "venue", "decade").agg(F.count(F.lit(1)).alias("papers"))
    prev = F.lag("papers").over(Window.partitionBy("kind", "venue").orderBy("decade"))
    prev_decade = F.lag("decade").over(Window.partitionBy("kind", "venue").orderBy("decade"))
    return counts.select(
        "kind", "venue", "decade", "papers",
        prev_decade.alias("previous_decade"),
        (F.col("papers") - prev).alias("change"),
    )


VENUE_GROWTH_SQL = "WITH" + PAPERS_CTE + """,
c AS (SELECT kind, venue, decade, count(*) AS papers FROM decaded
      WHERE decade IS NOT NULL AND venue IS NOT NULL GROUP BY 1, 2, 3)
SELECT kind, venue, decade, papers,
       lag(decade) OVER (PARTITION BY kind, venue ORDER BY decade) AS previous_decade,
       papers - lag(papers) OVER (PARTITION BY kind, venue ORDER BY decade) AS change
FROM c
"""


def venue_author_reach(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Per kind, venue and decade: distinct authors, how many are new to the venue, and their share.

    An author is new to a venue in the earliest decade with a dated paper of
    theirs there. The decades of one (kind, venue, author) are gathered as a
    set, combined map-side and never larger than the number of decades, so
    a venue with a large share of all papers is spread over its authors.
    """
    p = papers(articles, inproceedings).where(F.col("decade").isNotNull() & F.col("venue").isNotNull())
    au = explode_authors(p, ["kind", "venue", "decade"])
    per_author = au.groupBy("kind", "venue", "author").agg(F.collect_set("decade").alias("decades"))
    active = per_author.select(
        "kind", "venue", F.array_min("decades").alias("first"), F.explode("decades").alias("decade")
    )
    out = active.groupBy("kind", "venue", "decade").agg(
        F.count(F.lit(1)).alias("authors"), F.count_if(F.col("decade") == F.col("first")).alias("new_authors")
    )
    return out.select("kind", "venue", "decade", "authors", "new_authors", (F.col("new_authors") / F.col("authors")).alias("new_share"))


VENUE_AUTHOR_REACH_SQL = "WITH" + PAPERS_CTE + """,
a AS (SELECT DISTINCT kind, venue, decade, author FROM authorship WHERE decade IS NOT NULL AND venue IS NOT NULL),
f AS (SELECT *, min(decade) OVER (PARTITION BY kind, venue, author) AS first FROM a)
SELECT kind, venue, decade, count(*) AS authors, count(*) FILTER (WHERE decade = first) AS new_authors,
       count(*) FILTER (WHERE decade = first) / count(*) AS new_share
FROM f GROUP BY 1, 2, 3
"""
