"""Dump ingest against plain-Python versions of the same rules."""

import os

import pyarrow.parquet as pq
import pytest

from pubflow.plans import ingest
from pubflow.sources.dump import scan_records
from pubflow.sources.tables import DUMP_LINES_SCHEMA
from tests import brute
from tests.support import data_root

# Records written for the tests; names, keys and titles are made up.
ODD_FILE_A = """<?xml version="1.0" encoding="ISO-8859-1"?>
<!DOCTYPE bibliography SYSTEM "bibliography.dtd">
<bibliography>
<article key="a/1" mdate="2020-01-01">
<author>Zo&euml; Quinn</author>
<author></author>
<author>Zo&euml; Quinn</author>
<title>Sets with key="x" &lt;b&gt; inside &amp; <sub>2</sub> more</title>
<year> 2004</year>
<journal>J&#x41; Letters</journal>
</article>
<article mdate="2020-01-01" key="a/selfclosed"/>
<inproceedings mdate="2020-01-01">
<author>No Key</author>
</inproceedings>
<inproceedings key="a/bad">
<author>Bad &zzlig; Entity</author>
</inproceedings>
<inproceedings key="a/broken">
<author>Unclosed
<title>T</title>
</inproceedings>
<www key="w/1"><author>Skip Me</author></www>
<inproceedings key="dup/1"><author>First</author><booktitle>VLDB</booktitle><year>19xx</year></inproceedings>
<inproceedings key="a/2"><author>A</author><booktitle>STOC</booktitle><journal>+J</journal><year>1999</year><year>0</year></inproceedings>
</bibliography>"""

ODD_FILE_B = """<?xml version="1.0" encoding="ISO-8859-1"?>
<bibliography>
<article key="dup/1"><author>Second</author><journal>J</journal></article>
<book key="b/1"><author>Skip</author></book>
<article key="b/2">
<author>Long Record</author>
<title>Line one</title>
<year>1988</year>
<journal>J</journal>
</article>
</bibliography>"""


def odd_lines():
    out = []
    for name, text in (("a.xml", ODD_FILE_A), ("b.xml", ODD_FILE_B)):
        out += [(name, i + 1, t) for i, t in enumerate(text.split("\n"))]
    return out


def spark_rows(df):
    return sorted((tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect()), key=str)


def check(spark, lines):
    df = spark.createDataFrame(lines, DUMP_LINES_SCHEMA)
    loaded, rejects = brute.ingest(lines)
    assert spark_rows(ingest.ingest_dump(df)) == sorted(loaded, key=str)
    assert spark_rows(ingest.ingest_rejects(df)) == sorted(rejects, key=str)
    audit = {r["file_name"]: r for r in ingest.ingest_record_audit(df).collect()}
    for f, a in audit.items():
        assert a["records"] == a["loaded"] + a["rejected"]


def test_odd_records(spark):
    lines = odd_lines()
    check(spark, lines)
    df = spark.createDataFrame(lines, DUMP_LINES_SCHEMA)
    rej = {r["pubkey"] or r["start_line"]: r["reason"] for r in ingest.ingest_rejects(df).collect()}
    assert rej == {"a/bad": "bad_entity", "a/broken": "malformed", 13: "missing_key", "dup/1": "duplicate_key"}
    loaded = {r["pubkey"]: r for r in ingest.ingest_dump(df).collect()}
    assert loaded["a/1"]["title"] == 'Sets with key="x" <b> inside & 2 more'
    assert loaded["a/1"]["authors"] == ["Zoë Quinn"] and loaded["a/1"]["year"] == 2004
    assert loaded["a/1"]["venue"] == "JA Letters"
    assert loaded["a/selfclosed"]["authors"] == [] and loaded["a/selfclosed"]["title"] is None
    assert loaded["a/2"]["venue"] == "STOC+J" and loaded["a/2"]["year"] == 19990
    prefix = dict((r[0], r[1]) for r in ingest.title_markup_prefix(df).collect())
    assert prefix["a/1"] == 'Sets with key="x" <b> inside & '
    audit = {r["file_name"]: tuple(r)[1:] for r in ingest.ingest_record_audit(df).collect()}
    assert audit == {"a.xml": (7, 3, 4, 1), "b.xml": (2, 1, 1, 1)}
    kinds = {r["kind"]: tuple(r)[1:] for r in ingest.dump_kind_counts(df).collect()}
    assert kinds["article"] == (4, 4, 4) and kinds["inproceedings"] == (5, 4, 4)
    assert kinds["www"] == (1, 1, 1) and kinds["book"] == (1, 1, 1)


def test_entity_decode(spark):
    rows = [
        ("f", 1, "a &amp;uuml; b &uuml; &#252; &#xFC; &lt;i&gt;"),
        ("f", 2, "x &zzlig; y"),
        ("f", 3, "plain"),
        ("f", 4, "huge &#99999999999999999999999; &#xFFFFFFFFFFFFFFFFFF; &#x1F600;"),
        ("f", 5, "upper &#X41; is not a reference, &#x41; is"),
    ]
    df = spark.createDataFrame(rows, DUMP_LINES_SCHEMA)
    got = {r["line_no"]: (r["text_out"], r["ok"]) for r in ingest.xml_entity_decode(df).collect()}
    assert got == {
        1: ("a &uuml; b ü ü ü <i>", True),
        2: (None, False),
        4: ("huge &#99999999999999999999999; &#xFFFFFFFFFFFFFFFFFF; \U0001F600", True),
        5: ("upper &#X41; is not a reference, A is", True),
    }


def test_reference_outside_unicode_is_malformed(spark):
    rows = [("f", 1, '<article key="k"><title>x &#99999999999999999999; y</title></article>')]
    df = spark.createDataFrame(rows, DUMP_LINES_SCHEMA)
    assert [tuple(r) for r in ingest.ingest_rejects(df).collect()] == [("f", 1, "article", "k", "malformed")]


@pytest.mark.parametrize("block", [3, 7, 1 << 20])
def test_record_boundaries_do_not_depend_on_blocks(spark, block):
    lines = odd_lines()
    df = spark.createDataFrame(lines, DUMP_LINES_SCHEMA)
    got = sorted((r[0], r[1], r[2], r[3]) for r in scan_records(df, lines_per_block=block).select(
        "file_name", "start_line", "end_line", "kind").collect())
    want = sorted((f, s, e, k) for f, s, e, k, _ in brute.records(lines))
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_dump_matches_brute_force(spark, scale):
    root = data_root(scale)
    if root is None or not os.path.isdir(root):
        pytest.skip("TEST_DATA_DIR does not hold this scale")
    table = pq.read_table(f"{root}/dump_lines.parquet").to_pylist()
    lines = [(r["file_name"], r["line_no"], r["text"]) for r in table]
    check(spark, lines)
