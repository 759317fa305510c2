"""The stored tables, read with explicit schemas.

Schemas are declared, never inferred, so that a job fails fast on a
changed layout and Parquet scans read only the columns a plan needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ARTICLE_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("authors", T.ArrayType(T.StringType())),
    T.StructField("journal", T.StringType()),
    T.StructField("year", T.StringType()),
])

INPROC_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("authors", T.ArrayType(T.StringType())),
    T.StructField("booktitle", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("area", T.StringType()),
])

VENUE_AREAS_SCHEMA = T.StructType([
    T.StructField("venue", T.StringType()),
    T.StructField("area", T.StringType()),
])

AREA_UPDATES_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("pubkey", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("changed_by", T.StringType()),
])

DUMP_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
])

SCHEMAS = {
    "article_docs": ARTICLE_SCHEMA,
    "inproc_docs": INPROC_SCHEMA,
    "venue_areas": VENUE_AREAS_SCHEMA,
    "area_updates": AREA_UPDATES_SCHEMA,
    "dump_lines": DUMP_LINES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Catalog:
    """The stored tables below one folder, read lazily."""

    spark: SparkSession
    root: str

    @property
    def articles(self) -> DataFrame:
        return read_table(self.spark, self.root, "article_docs")

    @property
    def inproceedings(self) -> DataFrame:
        return read_table(self.spark, self.root, "inproc_docs")

    @property
    def venue_areas(self) -> DataFrame:
        return read_table(self.spark, self.root, "venue_areas")

    @property
    def area_updates(self) -> DataFrame:
        return read_table(self.spark, self.root, "area_updates")

    @property
    def dump_lines(self) -> DataFrame:
        return read_table(self.spark, self.root, "dump_lines")
