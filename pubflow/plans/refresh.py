"""Loading a newer dump into the stored collections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pubflow.plans.catalog import PUBLICATION_COLUMNS, PUBLICATION_SCHEMA
from pubflow.plans.papers import papers
from pubflow.sources.writers import write_new_table

#: What happened to a paper: new to the collections, replaced by another version, or as it was.
ADDED, CHANGED, SAME = "added", "changed", "same"


def merge_publications(stored: DataFrame, newer: DataFrame) -> DataFrame:
    """``stored`` with the papers of ``newer`` in place of those with their keys, and ``change``.

    Both hold the publication columns. A new paper replaces every stored one with
    its key, of either kind; other stored papers stay, also where both kinds
    share a key. ``newer`` must not repeat a key, and ``stored`` holds it at most
    once per kind, so a key never gathers more than three papers.
    """
    fields = F.struct(*PUBLICATION_COLUMNS)
    versions = stored.select("pubkey", fields.alias("old"), F.lit(None).cast(newer.select(fields).schema[0].dataType).alias("new"))
    versions = versions.unionByName(newer.select("pubkey", F.lit(None).cast(versions.schema["old"].dataType).alias("old"), fields.alias("new")))
    by_key = versions.groupBy("pubkey").agg(F.collect_list("old").alias("old"), F.first("new", ignorenulls=True).alias("new"))

    def changed(new: Column) -> Column:
        return F.exists("old", lambda old: ~old.eqNullSafe(new))

    state = F.when(F.size("old") == 0, ADDED).when(changed(F.col("new")), CHANGED).otherwise(SAME)
    outcome = F.when(F.col("new").isNull(), F.transform("old", lambda old: F.struct(old.alias("paper"), F.lit(SAME).alias("change")))).otherwise(
        F.array(F.struct(F.col("new").alias("paper"), state.alias("change")))
    )
    return by_key.select(F.explode(outcome).alias("r")).select("r.paper.*", "r.change")


def stored_publications(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """Both collections with the publication columns."""
    return papers(articles, inproceedings).select(*PUBLICATION_COLUMNS)


def write_refreshed(articles: DataFrame, inproceedings: DataFrame, newer: DataFrame, path: str) -> str:
    """Write the refreshed papers to the new folder ``path``, partitioned by kind."""
    return write_new_table(merge_publications(stored_publications(articles, inproceedings), newer), path, ["kind"])


def read_refreshed(spark: SparkSession, path: str) -> DataFrame:
    """A table that ``write_refreshed`` wrote, in its column order."""
    return spark.read.schema(PUBLICATION_SCHEMA + ", change string").parquet(path).select(*PUBLICATION_COLUMNS, "change")
