"""Area change log rules on small hand-built logs (keys and curators made up)."""

import datetime as dt

import pytest

from pubflow.functions.areas import Taxonomy, TaxonomyError
from pubflow.plans import updates
from pubflow.sources.tables import AREA_UPDATES_SCHEMA, INPROC_SCHEMA, VENUE_AREAS_SCHEMA
from pubflow.sources.writers import UnsafeWriteError, write_new_table
from tests.golden import TAXONOMY


def ts(day, hour=0):
    return dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def frames(spark):
    inp = spark.createDataFrame([
        ("c1", "T1", ["A"], "VLDB", "2001", None),
        ("c2", "T2", ["B"], "vldb", "2002", "Database"),
        ("c3", "T3", ["C"], None, "2003", None),
    ], INPROC_SCHEMA)
    log = spark.createDataFrame([
        (1, "c1", "Theory", ts(1), ts(1), "ann"),
        (2, "c1", "Systems", ts(3), ts(2), "ann"),
        (3, "c1", "ML-AI", ts(2), ts(4), "bob"),      # arrives late, older than change 2
        (3, "c1", "ML-AI", ts(2), ts(4), "bob"),      # delivered twice
        (4, "c2", None, ts(1), ts(1), "bob"),          # set to null
        (5, "c3", "database", ts(5), ts(5), "cat"),    # invalid value
        (6, "zz", "Theory", ts(5), ts(5), "cat"),      # unknown key
        (7, "c3", "Theory", ts(6), ts(6), "cat"),
        (8, "c3", "Systems", ts(6), ts(7), "cat"),     # same changed_at, greater id wins
    ], AREA_UPDATES_SCHEMA)
    tax = Taxonomy.of(spark.createDataFrame(TAXONOMY, VENUE_AREAS_SCHEMA))
    return inp, log, tax


def test_merge(frames):
    inp, log, tax = frames
    got = {r["_id"]: r["area"] for r in updates.apply_area_updates(inp, tax, log).collect()}
    assert got == {"c1": "Systems", "c2": None, "c3": "Systems"}


def test_late_and_rejected(frames):
    _, log, _ = frames
    late = [(r["update_id"], r["overtaken_by"]) for r in updates.late_area_updates(log).collect()]
    assert late == [(3, 2)]
    assert [r["update_id"] for r in updates.rejected_area_updates(log).collect()] == [5]
    latest = {r["pubkey"]: (r["update_id"], r["changes"]) for r in updates.latest_area_changes(log).collect()}
    assert latest == {"c1": (2, 3), "c2": (4, 1), "c3": (8, 2), "zz": (6, 1)}


def test_late_detection_does_not_depend_on_buckets(frames):
    _, log, _ = frames
    for width in (1, 3_600_000_000, 10 ** 15):
        late = [(r["update_id"], r["overtaken_by"]) for r in updates.late_area_updates(log, width).collect()]
        assert late == [(3, 2)]


def test_curators(frames):
    inp, log, _ = frames
    got = {r["changed_by"]: tuple(r)[1:6] for r in updates.curator_activity(log, inp).collect()}
    assert got == {"ann": (2, 2, 2, 0, 0), "bob": (3, 2, 2, 0, 0), "cat": (4, 4, 3, 1, 1)}


def test_taxonomy_with_a_venue_twice_is_rejected(spark):
    dup = spark.createDataFrame(TAXONOMY + [("VLDB", "Theory")], VENUE_AREAS_SCHEMA)
    with pytest.raises(TaxonomyError):
        Taxonomy.of(dup)


def test_large_taxonomy_is_joined(spark, frames):
    inp, log, _ = frames
    tax = Taxonomy.of(spark.createDataFrame(TAXONOMY, VENUE_AREAS_SCHEMA), max_lookup_rows=3)
    assert tax.mapping is None
    got = {r["_id"]: r["area"] for r in updates.apply_area_updates(inp, tax, log.limit(0)).collect()}
    assert got == {"c1": "Database", "c2": "UNKNOWN", "c3": "UNKNOWN"}


def test_refuses_to_write_over_its_input(spark, tmp_path):
    src = str(tmp_path / "t")
    spark.range(3).write.parquet(src)
    with pytest.raises(UnsafeWriteError):
        write_new_table(spark.read.parquet(src), src)
