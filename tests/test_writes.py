"""Jobs that persist tables: layout, quarantine and repeatability."""

import os

import pytest
from pyspark.sql import functions as F

import pubflow.jobs as jobs
from pubflow.config import new_table_path
from pubflow.functions.areas import Taxonomy
from pubflow.plans import areas, catalog
from pubflow.sources.tables import Catalog
from tests.support import data_root


@pytest.fixture(scope="module")
def tables(spark):
    root = data_root("odd")
    if root is None or not os.path.isdir(root):
        pytest.skip("TEST_DATA_DIR does not hold the odd tables")
    return Catalog(spark, root)


def test_publications_written_by_kind_with_quarantine(spark, tables):
    table, quarantine = new_table_path(spark, "t_pubs"), new_table_path(spark, "t_quar")
    catalog.write_publications(tables.articles, tables.inproceedings, table, quarantine)
    kinds = sorted(d for d in os.listdir(table.replace("file:", "")) if d.startswith("kind="))
    assert kinds == ["kind=article", "kind=inproceedings"]
    pubs = spark.read.parquet(table)
    assert pubs.groupBy("pubkey").count().where("count > 1").count() == 0
    quar = spark.read.parquet(quarantine)
    shared = catalog.duplicate_pubkeys(tables.articles, tables.inproceedings).count()
    assert quar.count() == 2 * shared
    total = tables.articles.count() + tables.inproceedings.count()
    assert pubs.count() + quar.count() == total


def test_tagging_is_repeatable(spark, tables):
    tax = Taxonomy.of(tables.venue_areas)
    first = areas.assign_area(tables.inproceedings, tax)
    second = areas.assign_area(first, tax)
    assert first.count() == tables.inproceedings.count()
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_tagged_table_reads_back(spark, tables):
    got = jobs.assign_area(spark, data_root("odd"))
    assert got.columns == ["_id", "title", "authors", "booktitle", "year", "area"]
    assert got.where(F.col("area").isNull()).count() == 0
