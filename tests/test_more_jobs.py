"""Field extraction, name variants and the one-shot report against independent computations."""

import json
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import pubflow.jobs as jobs
from pubflow.plans import ingest
from pubflow.sources.tables import DUMP_LINES_SCHEMA
from tests import brute
from tests.support import data_root
from tests.test_ingest import odd_lines


def test_field_extract_matches_brute_force(spark):
    lines = odd_lines()
    df = spark.createDataFrame(lines, DUMP_LINES_SCHEMA)
    got = sorted(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in ingest.xml_field_extract(df).collect())
    assert got == sorted(brute.raw_fields(lines))


def test_field_extract_stored_dump(spark):
    root = data_root("sf0.01")
    if root is None:
        pytest.skip("TEST_DATA_DIR not set")
    table = pq.read_table(f"{root}/dump_lines.parquet").to_pylist()
    lines = [(r["file_name"], r["line_no"], r["text"]) for r in table]
    got = sorted(tuple(tuple(x) if isinstance(x, list) else x for x in r)
                 for r in jobs.xml_field_extract(spark, root).collect())
    assert got == sorted(brute.raw_fields(lines))


def test_name_variants_match_python(spark):
    root = data_root("odd")
    if root is None:
        pytest.skip("TEST_DATA_DIR not set")
    papers = defaultdict(int)
    for name in ("article_docs", "inproc_docs"):
        for r in pq.read_table(f"{root}/{name}.parquet", columns=["authors"]).to_pylist():
            for a in set(x for x in r["authors"] if x):
                papers[a] += 1
    folded = defaultdict(list)
    for a in papers:
        folded[" ".join(unicodedata.normalize("NFC", a).casefold().split())].append(a)
    want = sorted((f, a, papers[a]) for f, names in folded.items() if len(names) > 1 for a in names)
    got = sorted(tuple(r) for r in jobs.author_name_variants(spark, root).collect())
    assert got == want and len(got) > 0


def test_report_agrees_with_the_single_jobs(spark):
    root = data_root("sf0.001")
    if root is None:
        pytest.skip("TEST_DATA_DIR not set")
    report = defaultdict(list)
    for r in jobs.run_report(spark, root).collect():
        report[r["query"]].append({**json.loads(r["key"]), **json.loads(r["value"])})
    singles = {
        "publication_counts": jobs.publication_counts, "papers_per_area": jobs.papers_per_area,
        "top_authors_in_area": jobs.top_authors_in_area, "authors_in_two_areas": jobs.authors_in_two_areas,
        "journal_leaning_authors": jobs.journal_leaning_authors, "top_cohort_authors": jobs.top_cohort_authors,
        "papers_per_decade": jobs.papers_per_decade, "avg_collaborators": jobs.avg_collaborators,
    }
    assert set(report) == set(singles)
    for name, job in singles.items():
        want = sorted(json.dumps(r.asDict(), sort_keys=True) for r in job(spark, root).collect())
        got = sorted(json.dumps(r, sort_keys=True) for r in report[name])
        assert got == want, name


def test_venue_author_reach_small(spark):
    from pubflow.plans import decades
    from pubflow.sources.tables import ARTICLE_SCHEMA, INPROC_SCHEMA
    art = spark.createDataFrame([
        ("a1", "t", ["Ann", "Bob", "Ann"], "J", "1991"),
        ("a2", "t", ["Ann", "Cy"], "J", "2003"),
        ("a3", "t", ["Dee", ""], "J", "2005"),
        ("a4", "t", ["Eve"], None, "2005"),   # no venue
        ("a5", "t", ["Fay"], "J", "n/a"),     # no readable year
        ("a6", "t", ["Bob"], "J", "1999"),
    ], ARTICLE_SCHEMA)
    inp = spark.createDataFrame([("c1", "t", ["Ann"], "J", "2001", None)], INPROC_SCHEMA)
    got = sorted(tuple(r) for r in decades.venue_author_reach(art, inp).collect())
    assert got == [
        ("article", "J", 1990, 2, 2, 1.0),
        ("article", "J", 2000, 3, 2, 2 / 3),
        ("inproceedings", "J", 2000, 1, 1, 1.0),
    ]
