"""From XML files to answers, and refreshed collections."""

import os

import pytest
from pyspark.sql import functions as F

from pubflow.config import new_table_path
from pubflow.functions.areas import Taxonomy
from pubflow.plans import catalog, ingest, refresh, report
from pubflow.sources.tables import VENUE_AREAS_SCHEMA
from pubflow.sources.xml_files import read_xml_lines
from tests.golden import GOLDEN_XML, TAXONOMY, lines_of

COLUMNS = "pubkey string, kind string, title string, authors array<string>, venue string, year int"


@pytest.fixture
def small_splits(spark):
    """Splits of a few hundred bytes, so that small files are read by many tasks."""
    settings = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_lines_are_numbered_across_splits_and_encodings(spark, tmp_path, small_splits):
    texts = {f"ł é {k}" if k % 7 else "" for k in range(400)}
    latin = ['<?xml version="1.0" encoding="iso-8859-1"?>', *(t.replace("ł", "é") for t in sorted(texts))]
    utf8 = ["<bibliography>", *sorted(texts)]
    os.makedirs(tmp_path / "deep" / "er")
    (tmp_path / "a.xml").write_bytes("\n".join(latin).encode("latin-1"))
    (tmp_path / "deep" / "er" / "b.xml").write_bytes("\ufeff".encode() + "\r\n".join(utf8).encode())
    rows = read_xml_lines(spark, str(tmp_path), new_table_path(spark, "t_lines")).collect()
    for name, want in (("a.xml", latin), ("b.xml", utf8)):
        found = sorted((r["line_no"], r["text"]) for r in rows if r["file_name"].endswith(name))
        assert found == list(enumerate(want, 1))


def test_report_from_files(spark, tmp_path, small_splits):
    (tmp_path / "part.xml").write_bytes(GOLDEN_XML.encode("latin-1"))
    broken = '<?xml version="1.0" encoding="UTF-8"?>\n<bibliography>\n<article><title>No key</title></article>\n</bibliography>'
    (tmp_path / "other.xml").write_text(broken, "utf-8")
    taxonomy = Taxonomy.of(spark.createDataFrame(TAXONOMY, VENUE_AREAS_SCHEMA))
    workspace = new_table_path(spark, "t_report")
    rows = report.report_from_xml(spark, str(tmp_path), taxonomy, workspace).collect()
    found = {tuple(r)[:3]: r["value"] for r in rows}
    assert len(found) == len(rows)
    assert found["publication_counts", "article", None] == 6 and found["publication_counts", "inproceedings", None] == 10
    assert found["papers_per_decade", "article", 2000] == 2
    assert found["authors_in_two_areas", None, None] == 2
    assert {k[0] for k in found} == set(report.REPORT_SHAPES)
    rejected = spark.read.parquet(f"{workspace}/quarantine").collect()
    assert [(os.path.basename(r["file_name"]), r["start_line"], r["reason"]) for r in rejected] == [("other.xml", 3, "missing_key")]


def test_publication_columns_are_in_order(spark):
    lines = spark.createDataFrame(lines_of(GOLDEN_XML), "file_name string, line_no long, text string")
    table = new_table_path(spark, "t_table")
    ingest.write_ingest(lines, table, new_table_path(spark, "t_rejects"), new_table_path(spark, "t_records"))
    assert catalog.read_publications(spark, table).columns == ["pubkey", "kind", "title", "authors", "venue", "year"]


def test_refreshed_papers(spark):
    stored = spark.createDataFrame([
        ("same", "article", "t", ["Ann"], "J", 2000), ("title", "article", None, ["Ann"], "J", 2000), ("kept", "article", "t", [], None, None),
        ("kept", "inproceedings", "t", [], None, None), ("kind", "inproceedings", "t", [], "J", 1999),
        ("both", "article", "t", [], "J", 1999), ("both", "inproceedings", "t", [], "J", 1999),
    ], COLUMNS)
    newer = spark.createDataFrame([
        ("same", "article", "t", ["Ann"], "J", 2000), ("title", "article", "t", ["Ann"], "J", 2000), ("kind", "article", "t", [], "J", 1999),
        ("both", "article", "t", [], "J", 1999), ("new", "article", None, [], None, None),
    ], COLUMNS)
    merged = refresh.merge_publications(stored, newer)
    assert merged.columns == [*catalog.PUBLICATION_COLUMNS, "change"]
    assert sorted((r["pubkey"], r["kind"], r["title"], r["change"]) for r in merged.where("pubkey != 'new'").collect()) == [
        ("both", "article", "t", "changed"), ("kept", "article", "t", "same"), ("kept", "inproceedings", "t", "same"),
        ("kind", "article", "t", "changed"), ("same", "article", "t", "same"), ("title", "article", "t", "changed"),
    ]
    assert merged.where("pubkey = 'new'").first()["change"] == "added"
    again = refresh.merge_publications(merged.drop("change"), newer)
    assert again.where(F.col("change") != "same").count() == 0 and again.count() == merged.count()
