"""Writing job outputs to new locations.

Parquet tables cannot be updated in place, and overwriting a folder that
the same plan reads deletes the data it needs. Every job therefore writes
to a fresh folder and refuses a target that one of its inputs reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pubflow.config import new_table_path

#: Spark's setting for deleting a job's shuffle files as soon as the job ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class UnsafeWriteError(ValueError):
    """The target folder would overwrite an input of the plan."""


def _input_roots(df: DataFrame) -> list[str]:
    try:
        files = df.inputFiles()
    except Exception:
        return []
    return [f.rstrip("/") for f in files]


def _norm(path: str) -> str:
    p = path.rstrip("/")
    if p.startswith("file:"):
        p = "/" + p[len("file:"):].lstrip("/")
    return p


def write_new_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to ``path``, which must not hold an input of ``df``.

    The write fails if ``path`` exists (mode ``errorifexists``), so no earlier
    table is ever replaced.
    """
    target = _norm(path)
    for f in _input_roots(df):
        src = _norm(f)
        if src == target or src.startswith(target + "/"):
            raise UnsafeWriteError(f"refusing to write over an input of the plan: {path}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then start from stored rows, which survive lost executors, and
    Spark knows the table's true size when it chooses a join. The shuffle files
    that led to the table are of no more use and would otherwise stay on the
    executors' disks until the driver happens to collect garbage.
    """
    spark: SparkSession = df.sparkSession
    path = new_table_path(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
