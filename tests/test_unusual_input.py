"""Input that stored tables rarely hold, with expected rows written by hand. All names and records are made up."""

from pubflow.functions.areas import Taxonomy
from pubflow.operators.graph import bfs_distances, min_label_components
from pubflow.plans import areas, catalog, ingest
from pubflow.sources.dump import scan_records
from pubflow.sources.tables import DUMP_LINES_SCHEMA, VENUE_AREAS_SCHEMA

ARTICLES = "_id string, title string, authors array<string>, journal string, year string"
PAPERS = "_id string, title string, authors array<string>, booktitle string, year string, area string"


def lines(spark, *texts):
    return spark.createDataFrame([("f", k + 1, t) for k, t in enumerate(texts)], DUMP_LINES_SCHEMA)


def test_open_record_ends_at_next_close_tag(spark):
    dump = lines(
        spark, "<bibliography>", "<www/>", '<article key="a">', "<year>1999</year>", '<article key="b">', "<year>2000</year>", "</article>"
    )
    found = scan_records(dump, lines_per_block=2).orderBy("start_line").collect()
    assert [tuple(r)[1:] for r in found] == [
        (3, 7, "article", '<article key="a">', False),
        (5, 7, "article", '<article key="b">\n<year>2000</year>\n</article>', True),
    ]
    assert [(r["pubkey"], r["reason"]) for r in ingest.ingest_rejects(dump).collect()] == [("a", "malformed")]


def test_lines_of_other_records_are_never_gathered(spark):
    other = spark.range(3, 50_003).selectExpr("'f' AS file_name", "id AS line_no", "'<www key=\"w\"></www>' AS text")
    dump = lines(spark, '<article key="a">', "</article>").unionByName(other)
    unclosed = spark.createDataFrame([("g", 1, '<article key="b">')], DUMP_LINES_SCHEMA).unionByName(
        other.selectExpr("'g' AS file_name", "line_no", "text")
    )
    found = scan_records(dump.unionByName(unclosed), lines_per_block=1000).orderBy("file_name").collect()
    assert [(r["file_name"], r["end_line"], r["text"]) for r in found] == [
        ("f", 2, '<article key="a">\n</article>'), ("g", 1, '<article key="b">')
    ]


def test_keys_and_character_data(spark):
    dump = lines(
        spark,
        '<article key="a&lt;1"><title><![CDATA[a <b> & c]]></title></article>',
        "<article key='single'><title>t</title></article>",
        '<article key="c>1"/>',
        '<article key="&nosuch;"><title>t</title></article>',
        "<article key='broken'><title>t</article>",
    )
    assert {r["pubkey"]: r["title"] for r in ingest.ingest_dump(dump).collect()} == {"a<1": "a <b> & c", "single": "t", "c>1": None}
    rejected = {(r["start_line"], r["pubkey"], r["reason"]) for r in ingest.ingest_rejects(dump).collect()}
    assert rejected == {(4, None, "bad_entity"), (5, "broken", "malformed")}


def test_dump_without_loadable_papers_gives_an_empty_table(spark, tmp_path):
    table, rejects, staging = (str(tmp_path / name) for name in ("table", "rejects", "staging"))
    ingest.write_ingest(lines(spark, "<bibliography>", "</bibliography>"), table, rejects, staging)
    stored = spark.read.schema(catalog.PUBLICATION_SCHEMA).parquet(table)
    assert stored.columns == catalog.PUBLICATION_COLUMNS and stored.count() == 0


def test_any_area_of_the_taxonomy_counts(spark):
    taxonomy = Taxonomy.of(spark.createDataFrame([("VLDB", "Database"), ("CHI", "HCI")], VENUE_AREAS_SCHEMA))
    papers = spark.createDataFrame(
        [("1", "t", ["Ann", "Bo"], "VLDB", "2001", None), ("2", "t", ["Ann"], "CHI", "2001", None), ("3", "t", ["Cy"], "X", None, None)], PAPERS
    )
    assert areas.authors_in_n_areas(papers, taxonomy, 2).first()["authors"] == 1
    assert {tuple(r) for r in areas.authors_by_area_count(papers, taxonomy).collect()} == {(0, 1), (1, 1), (2, 1)}


def test_long_chain_of_authors(spark):
    length = 210
    chain = spark.range(length).selectExpr("CAST(id AS string) AS group", "explode(array(id, id + 1)) AS n").selectExpr(
        "group", "lpad(CAST(n AS string), 4, '0') AS node"
    ).coalesce(1)
    assert {tuple(r) for r in bfs_distances(chain, "0000").collect()} == {(f"{k:04}", k) for k in range(length + 1)}
    assert {r["label"] for r in min_label_components(chain).collect()} == {"0000"}
