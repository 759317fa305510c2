"""Graph jobs against union-find and breadth-first search in Python; sketches against exact counts."""

import math
from collections import defaultdict, deque

import pyarrow.parquet as pq
import pytest

import pubflow.jobs as jobs
from pubflow.operators.graph import neighbour_lists
from tests.support import data_root


def paper_lists(root):
    out = []
    for name in ("article_docs", "inproc_docs"):
        for r in pq.read_table(f"{root}/{name}.parquet", columns=["authors"]).to_pylist():
            names = []
            for a in r["authors"]:
                if a and a not in names:
                    names.append(a)
            out.append(names)
    return out


@pytest.fixture(scope="module")
def root():
    r = data_root("sf0.001")
    if r is None:
        pytest.skip("TEST_DATA_DIR not set")
    return r


def test_components_match_union_find(spark, root):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for names in paper_lists(root):
        for a in names:
            parent.setdefault(a, a)
        for a in names[1:]:
            ra, rb = find(a), find(names[0])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for a in parent:
        groups[find(a)].append(a)
    want = {a: (min(g, key=lambda s: s.encode()), len(g)) for g in groups.values() for a in g}
    got = {r["author"]: (r["component"], r["size"]) for r in jobs.coauthor_components(spark, root).collect()}
    assert got == want


def test_distance_matches_bfs(spark, root):
    lists = paper_lists(root)
    counts = defaultdict(int)
    adj = defaultdict(set)
    for names in lists:
        for a in names:
            counts[a] += 1
            adj[a].update(n for n in names if n != a)
    source = min(counts, key=lambda a: (-counts[a], a.encode()))
    dist = {source: 0}
    q = deque([source])
    while q:
        a = q.popleft()
        for b in adj[a]:
            if b not in dist:
                dist[b] = dist[a] + 1
                q.append(b)
    got = {r["author"]: r["distance"] for r in jobs.collaboration_distance(spark, root).collect()}
    assert got == dist


def test_approximations_within_bounds(spark):
    r = data_root("sf0.01")
    if r is None:
        pytest.skip("TEST_DATA_DIR not set")
    exact = {(x["kind"], x["decade"]): x for x in jobs.approx_distinct_authors_per_decade(spark, r).collect()}
    pairs = jobs.coauthor_pairs(spark, r)
    au = jobs.author_kind_counts(spark, r)
    # Exact distinct authors per kind and decade, from the authorship relation.
    from pyspark.sql import functions as F
    from pubflow.plans.authors import paper_authorships
    from pubflow.sources.tables import Catalog
    c = Catalog(spark, r)
    true = {(x[0], x[1]): x[2] for x in paper_authorships(c.articles, c.inproceedings).where("decade is not null")
            .groupBy("kind", "decade").agg(F.count_distinct("author")).collect()}
    assert set(exact) == set(true)
    for k, v in true.items():
        assert abs(exact[k]["authors_est"] - v) <= 0.02 * v
    counts = sorted((x["papers"] for x in au.collect()), reverse=True)
    c20 = counts[19]
    top = jobs.approx_top_authors(spark, r).collect()
    assert len(top) == 20 and all(x["papers_est"] >= 0.99 * c20 for x in top)
    coll = defaultdict(list)
    for x in jobs.collaborator_counts(spark, r).collect():
        coll[x["decade"]].append(x["collaborators"])
    for x in jobs.approx_collaborator_quantiles(spark, r).collect():
        vals = sorted(coll[x["decade"]])
        n = len(vals)
        for q, got in ((0.5, x["p50"]), (0.9, x["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9
    assert pairs.count() > 0


def test_neighbours_are_listed_by_node(spark):
    links = [(a, 0) for a in range(1, 12_001)] + [(0, a) for a in range(1, 12_001)]
    rows = neighbour_lists(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) < 12_100
    assert sorted((a, r.b) for r in rows for a in r.neighbours) == sorted(links)
    assert neighbour_lists(spark.createDataFrame([], "a string, b string")).collect() == []
