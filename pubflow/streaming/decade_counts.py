"""Per-kind, per-decade paper counts kept current as papers arrive.

Both collections are read as file streams. The running counts live in the state
store of the streaming aggregation, as part of the checkpoint, and are read from
there: a count is stored once, and only with the files that it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pubflow.plans.papers import papers
from pubflow.sources.tables import ARTICLE_SCHEMA, INPROC_SCHEMA


def running_counts(articles: DataFrame, inproceedings: DataFrame) -> DataFrame:
    """The streaming aggregation: papers per kind and decade, papers without a year left out."""
    p = papers(articles, inproceedings).where(F.col("decade").isNotNull())
    return p.groupBy("kind", "decade").agg(F.count(F.lit(1)).alias("papers"))


def start(
    spark: SparkSession, article_source: str, inproc_source: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Count the papers of every file that has arrived in the two source folders, then stop."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    art = reader.schema(ARTICLE_SCHEMA).parquet(article_source)
    inp = reader.schema(INPROC_SCHEMA).parquet(inproc_source)
    return (
        running_counts(art, inp).writeStream.outputMode("update").format("noop")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """``kind, decade, papers`` after the last complete batch."""
    state = spark.read.format("statestore").load(checkpoint)
    return state.select("key.kind", "key.decade", F.col("value.count").alias("papers"))
