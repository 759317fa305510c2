"""Dump files loaded into the publication table as they arrive.

Each dump file arrives whole as one file of lines. Every batch finds and parses
its files' records and adds them to the staged records. A key that occurs twice,
in whatever files, bars all its records, so a row loaded earlier leaves the table
for the quarantine as soon as another record with its key arrives.

A batch that was interrupted is stored again. A record is known by its file and
first line and counts once, however often it is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pubflow.plans.ingest import REJECT_COLUMNS, loaded_papers, rejected_records, resolve_stored_duplicates, screen_records
from pubflow.sources.dump import parse_records, scan_records
from pubflow.sources.tables import DUMP_LINES_SCHEMA
from pubflow.sources.writers import write_new_table

RECORD = ["file_name", "start_line"]


def start(spark: SparkSession, lines_source: str, folder: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Load every dump file that has arrived, then stop.

    Each batch also adds to the quarantine: its own rejected records, and staged
    ones that share a key with it.
    """
    reader = spark.readStream.schema(DUMP_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        _screened(batch).write.mode("append").parquet(f"{folder}/staged")
        files = batch.select("file_name").distinct()
        staged = _staged(spark, folder).select(*REJECT_COLUMNS[:-1], "early_reason")
        own = staged.join(files, "file_name", "left_semi")
        shared = staged.join(own.where("early_reason is null").select("pubkey").distinct(), "pubkey", "left_semi").where("early_reason is null")
        touched = own.where("early_reason is not null").unionByName(shared)
        rejected_records(resolve_stored_duplicates(touched)).write.mode("append").parquet(f"{folder}/quarantine")

    return (
        reader.parquet(lines_source).writeStream.foreachBatch(load)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def _screened(lines: DataFrame) -> DataFrame:
    return screen_records(parse_records(scan_records(lines)))


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    schema = _screened(spark.createDataFrame([], DUMP_LINES_SCHEMA)).schema
    return spark.read.schema(schema).parquet(f"{folder}/staged").dropDuplicates(RECORD)


def current_publications(spark: SparkSession, folder: str) -> DataFrame:
    """The publication table over every file loaded so far."""
    return loaded_papers(resolve_stored_duplicates(_staged(spark, folder)))


def current_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine over every file loaded so far."""
    return spark.read.parquet(f"{folder}/quarantine").dropDuplicates(RECORD)


def publish(spark: SparkSession, folder: str, table_path: str) -> str:
    """Write the current table, partitioned by kind, to a new folder."""
    return write_new_table(current_publications(spark, folder), table_path, ["kind"])
