"""Author, title and network jobs against their plain-Python versions, on stored tables and on made-up papers."""

import math
import os

import pytest

import pubflow.jobs as jobs
from pubflow.functions.areas import Taxonomy
from pubflow.plans import authors, topics, updates
from pubflow.sources.tables import ARTICLE_SCHEMA, INPROC_SCHEMA, VENUE_AREAS_SCHEMA, Catalog
from tests import brute_topics as brute
from tests.support import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stored(request, spark):
    root = data_root(request.param)
    if root is None or not os.path.isdir(root):
        pytest.skip("TEST_DATA_DIR does not hold this scale")
    return root, Catalog(spark, root)


def plain(*tables):
    kinds = ("article", "inproceedings")
    return [{**r.asDict(), "kind": kind} for table, kind in zip(tables, kinds) for r in table.collect()]


def taxonomy_of(c):
    return {r["venue"]: r["area"] for r in c.venue_areas.collect()}


def close(got, want):
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert len(got[key]) == len(row)
        for x, y in zip(got[key], row):
            assert math.isclose(x, y, rel_tol=1e-9) if isinstance(y, float) else x == y, (key, got[key], row)


def test_unified_names(spark, stored):
    root, c = stored
    rows = jobs.unify_author_names(spark, root).collect()
    assert {(r["pubkey"], r["kind"]): r["authors"] for r in rows} == brute.unified_names(plain(c.articles, c.inproceedings))
    assert len(rows) == c.articles.count() + c.inproceedings.count()


def test_unifying_twice_changes_nothing(spark):
    # Names made up for the test.
    articles = spark.createDataFrame(
        [("1", "t", ["Ann Lee", "", "ANN LEE", "Bo"], "J", None), ("2", "t", ["ann  lee", "Straße"], "J", None), ("3", "t", ["STRASSE", "ann  lee"], "J", None)],
        ARTICLE_SCHEMA,
    )
    none = spark.createDataFrame([], INPROC_SCHEMA)
    once = {r["pubkey"]: r["authors"] for r in authors.unify_author_names(articles, none).collect()}
    assert once == {"1": ["ann  lee", "Bo"], "2": ["ann  lee", "STRASSE"], "3": ["STRASSE", "ann  lee"]}
    again = spark.createDataFrame([(k, "t", v, "J", None) for k, v in once.items()], ARTICLE_SCHEMA)
    assert {r["pubkey"]: r["authors"] for r in authors.unify_author_names(again, none).collect()} == once


def test_author_ranks(spark, stored):
    root, c = stored
    got = {r["author"]: r["rank"] for r in jobs.author_pagerank(spark, root).collect()}
    want = brute.pageranks(plain(c.articles, c.inproceedings))
    assert got.keys() == want.keys()
    assert max(abs(got[a] / want[a] - 1) for a in want) < 0.01
    assert abs(sum(got.values()) - 1) < 0.01


def test_stored_communities(spark):
    root = data_root("sf0.001")
    if root is None or not os.path.isdir(root):
        pytest.skip("TEST_DATA_DIR does not hold this scale")
    c = Catalog(spark, root)
    found = {r["author"]: (r["community"], r["members"]) for r in jobs.research_communities(spark, root).collect()}
    assert found == brute.communities(plain(c.articles, c.inproceedings))


def test_rising_words(spark, stored):
    root, c = stored
    rows = jobs.rising_title_words(spark, root).collect()
    close({(r["decade"], r["word"]): (r["papers"], r["gain"], r["rank"]) for r in rows}, brute.rising_words(plain(c.articles, c.inproceedings)))


def test_suggested_venue_areas(spark, stored):
    root, c = stored
    rows = jobs.suggest_venue_areas(spark, root).collect()
    close({r["venue"]: (r["authors"], r["area"], r["supporters"]) for r in rows}, brute.venue_areas(plain(c.inproceedings), taxonomy_of(c)))


def test_predicted_areas(spark, stored):
    root, c = stored
    rows = jobs.predict_area(spark, root).collect()
    got = {r["_id"]: (r["area"], r["probability"]) for r in rows}
    want = brute.predicted_areas(plain(c.inproceedings), taxonomy_of(c))
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k][1], want[k][1], rel_tol=1e-6) and (got[k][0] == want[k][0] or want[k][1] <= 0.5) for k in want)


@pytest.mark.parametrize("title", ["!?", None])
def test_areas_are_predicted_without_words_and_without_training(spark, title):
    taxonomy = Taxonomy.of(spark.createDataFrame([("VLDB", "Database")], VENUE_AREAS_SCHEMA))
    papers = spark.createDataFrame([("1", title, [], "VLDB", None, None), ("2", "new words", [], None, None, None)], INPROC_SCHEMA)
    found = [tuple(r) for r in topics.predict_area(papers, taxonomy).collect()]
    assert found == ([("2", "Database", 1.0)] if title else [])


def test_history_ends_with_the_merged_areas(spark, stored):
    root, c = stored
    history = jobs.area_history(spark, root)
    now = {r["_id"]: r["area"] for r in history.where("valid_to is null").collect()}
    merged = updates.apply_area_updates(c.inproceedings, Taxonomy.of(c.venue_areas), c.area_updates).collect()
    assert now == {r["_id"]: r["area"] for r in merged}
