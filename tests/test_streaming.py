"""Streaming jobs: files arriving in rounds, with a restart after each round."""

import datetime as dt

from pubflow.functions.areas import Taxonomy
from pubflow.plans import decades, ingest, updates
from pubflow.sources.tables import ARTICLE_SCHEMA, AREA_UPDATES_SCHEMA, DUMP_LINES_SCHEMA, INPROC_SCHEMA, VENUE_AREAS_SCHEMA
from pubflow.streaming import area_changes, decade_counts, dump_ingest
from tests.golden import TAXONOMY
from tests.test_ingest import ODD_FILE_A, ODD_FILE_B


def rows(df):
    return sorted((tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect()), key=str)


def test_decade_counts_survive_restarts(spark, tmp_path):
    art = [(f"a{i}", "t", ["X"], "J", str(1950 + i * 7)) for i in range(10)] + [("a-n", "t", [], "J", "n/a")]
    inp = [(f"c{i}", "t", ["Y"], "VLDB", f" {1960 + i * 5}", None) for i in range(8)]
    a_src, i_src = str(tmp_path / "a"), str(tmp_path / "i")
    ck = str(tmp_path / "ck")
    for lo, hi in ((0, 5), (5, 11)):
        spark.createDataFrame(art[lo:hi], ARTICLE_SCHEMA).write.mode("append").parquet(a_src)
        spark.createDataFrame(inp[lo:hi], INPROC_SCHEMA).write.mode("append").parquet(i_src)
        decade_counts.start(spark, a_src, i_src, ck, max_files_per_trigger=1).awaitTermination()
        # A run with nothing new must not count anything twice.
        decade_counts.start(spark, a_src, i_src, ck).awaitTermination()
    want = decades.papers_per_decade_all(spark.createDataFrame(art, ARTICLE_SCHEMA), spark.createDataFrame(inp, INPROC_SCHEMA))
    assert rows(decade_counts.current_counts(spark, ck)) == rows(want)


def test_area_changes_survive_restarts(spark, tmp_path):
    t = lambda d: dt.datetime(2026, 2, d, tzinfo=dt.timezone.utc)
    inp = spark.createDataFrame([("c1", "T", ["A"], "VLDB", "2001", None), ("c2", "T", ["B"], "X", "2002", None)], INPROC_SCHEMA)
    log = [
        (1, "c1", "Theory", t(1), t(1), "ann"), (2, "c1", "Systems", t(3), t(2), "ann"),
        (3, "c1", "ML-AI", t(2), t(4), "bob"), (3, "c1", "ML-AI", t(2), t(4), "bob"),
        (4, "c2", "bad", t(5), t(5), "bob"), (5, "zz", "Theory", t(5), t(5), "cat"),
    ]
    tax = Taxonomy.of(spark.createDataFrame(TAXONOMY, VENUE_AREAS_SCHEMA))
    src, folder = str(tmp_path / "src"), str(tmp_path / "changes")
    for chunk in (log[:2], log[2:4], log[4:]):
        spark.createDataFrame(chunk, AREA_UPDATES_SCHEMA).write.mode("append").parquet(src)
        area_changes.start(spark, src, folder, max_files_per_trigger=1).awaitTermination()
    full = spark.createDataFrame(log, AREA_UPDATES_SCHEMA)
    assert rows(area_changes.current_table(spark, inp, tax, folder)) == rows(updates.apply_area_updates(inp, tax, full))
    assert rows(area_changes.current_quarantine(spark, folder)) == rows(updates.rejected_area_updates(full))


def test_dump_files_survive_restarts_and_late_duplicates(spark, tmp_path):
    src, folder = str(tmp_path / "src"), str(tmp_path / "dump")
    seen = []
    for name, text in (("a.xml", ODD_FILE_A), ("b.xml", ODD_FILE_B)):
        lines = [(name, i + 1, t) for i, t in enumerate(text.split("\n"))]
        seen += lines
        spark.createDataFrame(lines, DUMP_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        dump_ingest.start(spark, src, folder).awaitTermination()
        # Both tables are right after every file, not only after the last.
        whole = spark.createDataFrame(seen, DUMP_LINES_SCHEMA)
        assert rows(dump_ingest.current_publications(spark, folder)) == rows(ingest.ingest_dump(whole))
        assert ("dup/1" in {r["pubkey"] for r in dump_ingest.current_publications(spark, folder).collect()}) == (name == "a.xml")
        assert rows(dump_ingest.current_rejects(spark, folder)) == rows(ingest.ingest_rejects(whole))


def test_records_stored_again_after_an_interruption_count_once(spark, tmp_path):
    src, folder = str(tmp_path / "src"), tmp_path / "dump"
    lines = [(name, i + 1, t) for name, text in (("a.xml", ODD_FILE_A), ("b.xml", ODD_FILE_B)) for i, t in enumerate(text.split("\n"))]
    whole = spark.createDataFrame(lines, DUMP_LINES_SCHEMA)
    whole.coalesce(1).write.parquet(src)
    dump_ingest.start(spark, src, str(folder)).awaitTermination()
    # Without its commit, the batch counts as interrupted after it had stored everything.
    for mark in ("0", ".0.crc"):
        (folder / "checkpoint" / "commits" / mark).unlink(missing_ok=True)
    dump_ingest.start(spark, src, str(folder)).awaitTermination()
    stored = spark.read.parquet(str(folder / "staged"))
    assert stored.count() == 2 * stored.distinct().count()
    assert rows(dump_ingest.current_publications(spark, str(folder))) == rows(ingest.ingest_dump(whole))
    assert rows(dump_ingest.current_rejects(spark, str(folder))) == rows(ingest.ingest_rejects(whole))
