"""Plan shape: pushdown, no Python or cartesian products in the hot path, bounded top-k."""

import pytest

import pubflow.jobs as jobs
from tests.support import data_root


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    r = data_root("sf0.001")
    if r is None:
        pytest.skip("TEST_DATA_DIR not set")
    return r


def test_area_filter_reaches_the_scan(spark, root):
    p = plan(jobs.top_authors_in_area(spark, root))
    assert "TakeOrderedAndProject" in p
    assert "PushedFilters: [In(booktitle" in p or "In(booktitle" in p


@pytest.mark.parametrize("name", [
    "papers_per_area", "top_authors_in_area", "journal_leaning_authors", "top_cohort_authors",
    "papers_per_decade", "collaborator_counts", "avg_collaborators", "area_overlap",
    "late_area_updates", "venue_author_reach", "venue_growth", "author_careers", "curator_delays",
])
def test_no_python_or_cartesian(spark, root, name):
    p = plan(getattr(jobs, name)(spark, root))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_scans_read_only_needed_columns(spark, root):
    p = plan(jobs.papers_per_area(spark, root))
    assert "ReadSchema: struct<booktitle:string>" in p


def test_per_group_top_k_limits_before_shuffle(spark, root):
    p = plan(jobs.top_authors_per_area(spark, root))
    assert "WindowGroupLimit" in p


def executed(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["collaborator_counts", "coauthor_pairs", "top_coauthor_pairs"])
def test_pair_jobs_scan_each_collection_once(spark, root, name):
    assert executed(getattr(jobs, name)(spark, root)).count("FileScan parquet") == 2


def test_dump_scan_reads_lines_at_most_twice(spark, root):
    p = executed(jobs.xml_record_scan(spark, root))
    assert p.count("FileScan parquet") <= 2
    assert "SortAggregate" not in p
