"""Area jobs: tagging conference papers and counting by research area.

Every job here derives the area from the taxonomy and ignores any area
stored by an earlier tagging run, except ``area_tag_changes``, which
compares the two. Jobs that accept ``taxonomy=None`` instead read the
``area`` column of a conference table that has already been tagged, as
the one-shot report does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pubflow.functions.areas import REPORTED_AREAS, UNKNOWN, Taxonomy, in_area, with_area
from pubflow.operators.ranking import top_k, top_k_per_group
from pubflow.plans.papers import conference_papers, explode_authors
from pubflow.plans.sqlparts import CONF_CTE
from pubflow.sources.writers import write_new_table

INPROC_COLUMNS = ["_id", "title", "authors", "booktitle", "year", "area"]


def assign_area(inproceedings: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Every conference paper with ``area`` replaced by its taxonomy area."""
    return with_area(inproceedings.drop("area"), taxonomy, "booktitle", "area").select(*INPROC_COLUMNS)


ASSIGN_AREA_SQL = """
SELECT i._id, i.title, i.authors, i.booktitle, i.year, coalesce(v.area, 'UNKNOWN') AS area
FROM inproc_docs i LEFT JOIN venue_areas v ON i.booktitle = v.venue
"""


def write_tagged(inproceedings: DataFrame, taxonomy: Taxonomy, path: str) -> str:
    """Write the tagged conference table to the new folder ``path``."""
    return write_new_table(assign_area(inproceedings, taxonomy), path)


def papers_per_area(inproceedings: DataFrame, taxonomy: Taxonomy | None) -> DataFrame:
    """Conference papers per area, UNKNOWN included."""
    cols = ["booktitle"] + (["area"] if taxonomy is None else [])
    tagged = with_area(inproceedings.select(*cols), taxonomy)
    return tagged.groupBy("area").agg(F.count(F.lit(1)).alias("papers"))


PAPERS_PER_AREA_SQL = "WITH" + CONF_CTE + "SELECT area, count(*) AS papers FROM conf GROUP BY 1"


def venue_in_taxonomy(inproceedings: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Conference papers whose booktitle is exactly a taxonomy venue, with its area."""
    inp = inproceedings.select("_id", "booktitle")
    if taxonomy.mapping is not None:
        listed = inp.where(F.col("booktitle").isin(sorted(taxonomy.mapping)))
        return listed.withColumn("area", taxonomy.lookup(F.col("booktitle")))
    tax = taxonomy.frame.select(F.col("venue").alias("booktitle"), "area")
    return inp.join(tax, "booktitle", "inner").select("_id", "booktitle", "area")


VENUE_IN_TAXONOMY_SQL = """
SELECT i._id, i.booktitle, v.area FROM inproc_docs i JOIN venue_areas v ON i.booktitle = v.venue
"""


def venue_not_in_taxonomy(inproceedings: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Conference papers whose booktitle is null or in no taxonomy list."""
    inp = inproceedings.select("_id", "booktitle")
    if taxonomy.mapping is not None:
        listed = F.coalesce(F.col("booktitle").isin(sorted(taxonomy.mapping)), F.lit(False))
        return inp.where(~listed)
    tax = taxonomy.frame.select(F.col("venue").alias("booktitle"))
    return inp.join(tax, "booktitle", "left_anti").select("_id", "booktitle")


VENUE_NOT_IN_TAXONOMY_SQL = """
SELECT i._id, i.booktitle FROM inproc_docs i
WHERE i.booktitle IS NULL OR i.booktitle NOT IN (SELECT venue FROM venue_areas)
"""


def area_papers(inproceedings: DataFrame, taxonomy: Taxonomy, area: str = "Database") -> DataFrame:
    """Conference papers of one area, with the stored year and list."""
    return in_area(inproceedings, taxonomy, area).select("_id", "booktitle", "year", "authors")


AREA_PAPERS_SQL = """
SELECT i._id, i.booktitle, i.year, i.authors FROM inproc_docs i JOIN venue_areas v ON i.booktitle = v.venue
WHERE v.area = 'Database'
"""


def area_tag_changes(inproceedings: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Conference papers whose stored area differs from the taxonomy's."""
    inp = inproceedings.select("_id", "booktitle", F.col("area").alias("stored_area"))
    tagged = with_area(inp, taxonomy, "booktitle", "new_area")
    return tagged.where(F.col("stored_area").isNotNull() & (F.col("stored_area") != F.col("new_area")))


AREA_TAG_CHANGES_SQL = """
SELECT i._id, i.booktitle, i.area AS stored_area, coalesce(v.area, 'UNKNOWN') AS new_area
FROM inproc_docs i LEFT JOIN venue_areas v ON i.booktitle = v.venue
WHERE i.area IS NOT NULL AND i.area <> coalesce(v.area, 'UNKNOWN')
"""


def area_trend_per_decade(inproceedings: DataFrame, taxonomy: Taxonomy | None) -> DataFrame:
    """Conference papers per decade and area, all five areas."""
    conf = conference_papers(inproceedings, taxonomy).where(F.col("decade").isNotNull())
    return conf.groupBy("decade", "area").agg(F.count(F.lit(1)).alias("papers"))


AREA_TREND_PER_DECADE_SQL = "WITH" + CONF_CTE + """
SELECT decade, area, count(*) AS papers FROM conf_d WHERE decade IS NOT NULL GROUP BY 1, 2
"""


def conference_authorships(inproceedings: DataFrame, taxonomy: Taxonomy | None) -> DataFrame:
    """``pubkey, area, year, decade, author`` per conference paper and distinct name."""
    conf = conference_papers(inproceedings, taxonomy)
    return explode_authors(conf, ["pubkey", "area", "year", "decade"])


def author_decade_areas(inproceedings: DataFrame, taxonomy: Taxonomy | None) -> DataFrame:
    """Distinct (author, decade, known area) memberships from dated conference papers."""
    au = conference_authorships(inproceedings, taxonomy)
    return au.where((F.col("area") != UNKNOWN) & F.col("decade").isNotNull()).select("author", "decade", "area").distinct()


AUTHOR_DECADE_AREAS_SQL = "WITH" + CONF_CTE + """
SELECT DISTINCT author, decade, area FROM conf_authorship WHERE area <> 'UNKNOWN' AND decade IS NOT NULL
"""


def author_area_decade_counts(inproceedings: DataFrame, taxonomy: Taxonomy | None) -> DataFrame:
    """Conference papers per author, area (all five) and decade."""
    au = conference_authorships(inproceedings, taxonomy).where(F.col("decade").isNotNull())
    return au.groupBy("author", "area", "decade").agg(F.count(F.lit(1)).alias("papers"))


AUTHOR_AREA_DECADE_COUNTS_SQL = "WITH" + CONF_CTE + """
SELECT author, area, decade, count(*) AS papers FROM conf_authorship WHERE decade IS NOT NULL GROUP BY 1, 2, 3
"""


def area_sets_of(conf_authorships: DataFrame) -> DataFrame:
    """``author, areas``: the known areas of each author's conference papers, in order.

    Sets combine map-side and hold no more than the taxonomy's areas, so a
    prolific author costs one small partial row per task.
    """
    known = F.when(F.col("area") != UNKNOWN, F.col("area"))
    return conf_authorships.groupBy("author").agg(F.sort_array(F.collect_set(known)).alias("areas"))


def author_area_sets(inproceedings: DataFrame, taxonomy: Taxonomy | None) -> DataFrame:
    """``author, areas`` over the conference papers (see ``area_sets_of``)."""
    return area_sets_of(conference_authorships(inproceedings, taxonomy))


def authors_by_area_count(inproceedings: DataFrame, taxonomy: Taxonomy | None) -> DataFrame:
    """Authors of conference papers by how many distinct known areas they published in."""
    sets = author_area_sets(inproceedings, taxonomy)
    return sets.groupBy(F.size("areas").alias("areas")).agg(F.count(F.lit(1)).alias("authors"))


AUTHORS_BY_AREA_COUNT_SQL = "WITH" + CONF_CTE + """
SELECT CAST(n AS INTEGER) AS areas, count(*) AS authors FROM (
  SELECT author, count(DISTINCT CASE WHEN area <> 'UNKNOWN' THEN area END) AS n FROM conf_authorship GROUP BY 1
) GROUP BY 1
"""


def count_with_n_areas(sets: DataFrame, n: int = 2) -> DataFrame:
    """One row: authors with exactly ``n`` known areas."""
    return sets.agg(F.count_if(F.size("areas") == n).alias("authors"))


def authors_in_n_areas(inproceedings: DataFrame, taxonomy: Taxonomy | None, n: int = 2) -> DataFrame:
    """One row: the number of authors with exactly ``n`` known areas."""
    return count_with_n_areas(author_area_sets(inproceedings, taxonomy), n)


AUTHORS_IN_TWO_AREAS_SQL = "WITH" + CONF_CTE + """
SELECT count(*) AS authors FROM (
  SELECT author FROM conf_authorship WHERE area <> 'UNKNOWN' GROUP BY 1 HAVING count(DISTINCT area) = 2
)
"""


def area_overlap(inproceedings: DataFrame, taxonomy: Taxonomy | None) -> DataFrame:
    """Authors having both areas, for all 16 ordered pairs of the reported areas."""
    sets = author_area_sets(inproceedings, taxonomy)
    per_set = sets.groupBy("areas").agg(F.count(F.lit(1)).alias("n"))
    pairs = per_set.select("n", F.explode("areas").alias("area1"), "areas").select("n", "area1", F.explode("areas").alias("area2"))
    counted = pairs.groupBy("area1", "area2").agg(F.sum("n").alias("authors"))
    full = sets.sparkSession.createDataFrame(
        [(a, b) for a in REPORTED_AREAS for b in REPORTED_AREAS], "area1 string, area2 string"
    )
    return full.join(counted, ["area1", "area2"], "left").select(
        "area1", "area2", F.coalesce("authors", F.lit(0)).cast("bigint").alias("authors")
    )


AREA_OVERLAP_SQL = "WITH" + CONF_CTE + """,
aa AS (SELECT DISTINCT author, area FROM conf_authorship WHERE area <> 'UNKNOWN'),
k AS (SELECT * FROM (VALUES ('Database'), ('ML-AI'), ('Systems'), ('Theory')) t(area))
SELECT k1.area AS area1, k2.area AS area2,
  (SELECT count(*) FROM aa x JOIN aa y ON x.author = y.author WHERE x.area = k1.area AND y.area = k2.area) AS authors
FROM k k1, k k2
"""


def rank_authors(authorships: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` authors listed on most rows of ``authorships``; ties by name."""
    counts = authorships.groupBy("author").agg(F.count(F.lit(1)).alias("papers"))
    return top_k(counts, [F.col("papers").desc(), F.col("author").asc()], k)


def top_authors_in_area(inproceedings: DataFrame, taxonomy: Taxonomy | None, area: str = "Database", k: int = 20) -> DataFrame:
    """The ``k`` authors with most conference papers in ``area``; ties by name."""
    cols = ["_id", "booktitle", "authors"] + (["area"] if taxonomy is None else [])
    papers_in = in_area(inproceedings.select(*cols), taxonomy, area)
    return rank_authors(explode_authors(papers_in, []), k)


TOP_AUTHORS_IN_AREA_SQL = "WITH" + CONF_CTE + """
SELECT author, count(*) AS papers FROM conf_authorship WHERE area = 'Database'
GROUP BY 1 ORDER BY papers DESC, author LIMIT 20
"""


def top_authors_per_area(inproceedings: DataFrame, taxonomy: Taxonomy | None, k: int = 20) -> DataFrame:
    """The ``k`` best authors of each of the five areas, ranked 1..k."""
    au = conference_authorships(inproceedings, taxonomy)
    counts = au.groupBy("area", "author").agg(F.count(F.lit(1)).alias("papers"))
    ranked = top_k_per_group(counts, ["area"], [F.col("papers").desc(), F.col("author").asc()], k)
    return ranked.select("area", "author", "papers", F.col("rank").cast("int").alias("rank"))


TOP_AUTHORS_PER_AREA_SQL = "WITH" + CONF_CTE + """
SELECT * FROM (
  SELECT area, author, papers, CAST(row_number() OVER (PARTITION BY area ORDER BY papers DESC, author) AS INTEGER) AS rank
  FROM (SELECT area, author, count(*) AS papers FROM conf_authorship GROUP BY 1, 2)
) WHERE rank <= 20
"""


def area_shift(inproceedings: DataFrame, taxonomy: Taxonomy | None) -> DataFrame:
    """Authors whose main known area changes from one active decade to their next.

    An author's main area in a decade is the known area with most of their
    conference papers that decade, ties by area name. The window runs over
    one row per author and decade, so its groups are bounded by the number
    of decades.
    """
    au = conference_authorships(inproceedings, taxonomy).where(
        (F.col("area") != UNKNOWN) & F.col("decade").isNotNull()
    )
    counts = au.groupBy("author", "decade", "area").agg(F.count(F.lit(1)).alias("papers"))
    main = counts.groupBy("author", "decade").agg(
        F.min(F.struct((-F.col("papers")).alias("neg"), F.col("area").alias("area"))).alias("m")
    ).select("author", "decade", F.col("m.area").alias("area"), (-F.col("m.neg")).alias("papers"))
    w = Window.partitionBy("author").orderBy("decade")
    shifted = main.select(
        "author",
        F.lag("decade").over(w).alias("from_decade"),
        F.lag("area").over(w).alias("from_area"),
        F.col("decade").alias("to_decade"),
        F.col("area").alias("to_area"),
    )
    return shifted.where(F.col("from_area").isNotNull() & (F.col("from_area") != F.col("to_area")))


AREA_SHIFT_SQL = "WITH" + CONF_CTE + """,
c AS (SELECT author, decade, area, count(*) AS papers FROM conf_authorship
      WHERE area <> 'UNKNOWN' AND decade IS NOT NULL GROUP BY 1, 2, 3),
m AS (SELECT author, decade, area FROM (
        SELECT *, row_number() OVER (PARTITION BY author, decade ORDER BY papers DESC, area) AS rn FROM c
      ) WHERE rn = 1),
s AS (SELECT author, lag(decade) OVER (PARTITION BY author ORDER BY decade) AS from_decade,
             lag(area) OVER (PARTITION BY author ORDER BY decade) AS from_area,
             decade AS to_decade, area AS to_area FROM m)
SELECT * FROM s WHERE from_area IS NOT NULL AND from_area <> to_area
"""
