"""Shared pieces of the DuckDB SQL that states what some queries return.

The statements run over views named after the stored tables and serve as
independent checks of the Spark plans in the tests.
"""

# Both collections as one relation of papers, with the readable year and decade.
PAPERS_CTE = """
papers AS (
  SELECT _id AS pubkey, 'article' AS kind, authors, journal AS venue, year AS year_text FROM article_docs
  UNION ALL
  SELECT _id AS pubkey, 'inproceedings' AS kind, authors, booktitle AS venue, year AS year_text FROM inproc_docs
),
dated AS (
  SELECT *, CASE WHEN regexp_full_match(trim(year_text), '[0-9]{1,9}') THEN CAST(trim(year_text) AS INTEGER) END AS year
  FROM papers
),
decaded AS (SELECT *, CAST(floor(year / 10) * 10 AS INTEGER) AS decade FROM dated),
authorship AS (
  SELECT DISTINCT pubkey, kind, venue, year, decade, author
  FROM (SELECT pubkey, kind, venue, year, decade, unnest(authors) AS author FROM decaded)
  WHERE author IS NOT NULL AND author <> ''
)
"""

# Conference papers with their taxonomy area, readable year and decade.
CONF_CTE = """
conf AS (
  SELECT i._id AS pubkey, i.authors, i.booktitle, coalesce(v.area, 'UNKNOWN') AS area,
         CASE WHEN regexp_full_match(trim(i.year), '[0-9]{1,9}') THEN CAST(trim(i.year) AS INTEGER) END AS year
  FROM inproc_docs i LEFT JOIN venue_areas v ON i.booktitle = v.venue
),
conf_d AS (SELECT *, CAST(floor(year / 10) * 10 AS INTEGER) AS decade FROM conf),
conf_authorship AS (
  SELECT DISTINCT pubkey, area, year, decade, author
  FROM (SELECT pubkey, area, year, decade, unnest(authors) AS author FROM conf_d)
  WHERE author IS NOT NULL AND author <> ''
)
"""

# Distinct ordered co-author pairs per decade over dated papers of both kinds.
PAIRS_CTE = """
pairs AS (
  SELECT DISTINCT a.author AS author1, b.author AS author2, a.decade
  FROM authorship a JOIN authorship b ON a.pubkey = b.pubkey AND a.kind = b.kind
  WHERE a.author <> b.author AND a.decade IS NOT NULL
),
collab AS (SELECT author1 AS author, decade, count(*) AS collaborators FROM pairs GROUP BY 1, 2)
"""

# The distinct area changes whose value is a valid area or null.
VALID_CHANGES_CTE = """
changes AS (SELECT DISTINCT * FROM area_updates),
valid AS (
  SELECT * FROM changes
  WHERE area IS NULL OR area IN ('Database', 'Theory', 'Systems', 'ML-AI', 'UNKNOWN')
)
"""
