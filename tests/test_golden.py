"""The golden bibliography: ingest, then every report question on the loaded rows."""

import pytest
from pyspark.sql import functions as F

from pubflow.functions.areas import Taxonomy
from pubflow.plans import areas, authors, catalog, ingest
from pubflow.sources.tables import DUMP_LINES_SCHEMA, VENUE_AREAS_SCHEMA
from tests.golden import GOLDEN_XML, TAXONOMY, lines_of


@pytest.fixture(scope="module")
def loaded(spark):
    lines = spark.createDataFrame(lines_of(GOLDEN_XML), DUMP_LINES_SCHEMA)
    pubs = ingest.ingest_dump(lines).cache()
    art = pubs.where("kind = 'article'").select(
        F.col("pubkey").alias("_id"), "title", "authors", F.col("venue").alias("journal"),
        F.col("year").cast("string").alias("year"))
    inp = pubs.where("kind = 'inproceedings'").select(
        F.col("pubkey").alias("_id"), "title", "authors", F.col("venue").alias("booktitle"),
        F.col("year").cast("string").alias("year"), F.lit(None).cast("string").alias("area"))
    tax = Taxonomy.of(spark.createDataFrame(TAXONOMY, VENUE_AREAS_SCHEMA))
    return pubs, art, inp, tax


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_rows(loaded):
    pubs = {r["pubkey"]: r for r in loaded[0].collect()}
    assert len(pubs) == 16 and "p1" not in pubs and "w1" not in pubs
    assert pubs["j1"]["authors"] == ["Ann", "Bob"]
    assert pubs["j2"]["title"] == "On k-means."
    assert pubs["j3"]["title"] == " Padded " and pubs["j3"]["year"] is None
    assert pubs["j4"]["venue"] == "J2X" and pubs["j4"]["title"] == "Early work."
    assert pubs["j5"]["title"] is None and pubs["j5"]["authors"] == [] and pubs["j5"]["venue"] is None
    assert pubs["j6"]["title"] == "R & D." and pubs["j6"]["authors"] == ["Müller"]
    assert pubs["c9"]["venue"] is None and pubs["c7"]["authors"] == []


def test_title_prefix(spark):
    lines = spark.createDataFrame(lines_of(GOLDEN_XML), DUMP_LINES_SCHEMA)
    got = dict(rows(ingest.title_markup_prefix(lines)))
    assert got["j2"] == "On " and got["j4"] is None and got["j1"] == "Plain."


def test_empty_collections_count_zero(spark, loaded):
    _, art, inp, _ = loaded
    assert rows(catalog.publication_counts(art.limit(0), inp)) == [("article", 0), ("inproceedings", 10)]
    q = {r["kind"]: r["papers"] for r in catalog.publication_quality(art.limit(0), inp).collect()}
    assert q == {"article": 0, "inproceedings": 10}
