"""Area changes applied continuously as the change log streams in.

Arriving changes are stored as they are, valid and invalid ones apart, by Spark's
file sink, which keeps each batch once. The current table is the taxonomy-tagged
conference table merged with the greatest valid change per key: a late change
older than one already applied never overrides it, and a copy that is delivered
again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pubflow.functions.areas import Taxonomy
from pubflow.plans.areas import assign_area
from pubflow.plans.updates import CHANGE_COLUMNS, is_valid_area, latest_area_changes, merge_area_changes, rejected_area_updates
from pubflow.sources.tables import AREA_UPDATES_SCHEMA

ARRIVED_SCHEMA = T.StructType(AREA_UPDATES_SCHEMA.fields + [T.StructField("state", T.StringType())])


def start(spark: SparkSession, updates_source: str, folder: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Store the changes of every log file that has arrived, then stop.

    Invalid changes go to a part of the table of their own, the quarantine.
    """
    reader = spark.readStream.schema(AREA_UPDATES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    state = F.when(is_valid_area(F.col("area")), "valid").otherwise("quarantined")
    return (
        reader.parquet(updates_source).withColumn("state", state).writeStream.format("parquet").partitionBy("state")
        .option("path", f"{folder}/changes")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def _arrived(spark: SparkSession, folder: str, state: str) -> DataFrame:
    stored = spark.read.schema(ARRIVED_SCHEMA).parquet(f"{folder}/changes")
    return stored.where(F.col("state") == state).select(*CHANGE_COLUMNS)


def current_table(spark: SparkSession, inproceedings: DataFrame, taxonomy: Taxonomy, folder: str) -> DataFrame:
    """The conference table with every change applied so far."""
    winners = latest_area_changes(_arrived(spark, folder, "valid"))
    return merge_area_changes(assign_area(inproceedings, taxonomy), winners)


def current_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid changes seen so far, each once."""
    return rejected_area_updates(_arrived(spark, folder, "quarantined"))
