"""XML dump files as a table of numbered lines.

A dump file can be far larger than one task should read, so Spark splits it
and every task numbers its own lines. The splits' line counts, one small row
each, then give every split the number of lines before it. No step needs a
whole file in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pubflow.sources.tables import DUMP_LINES_SCHEMA
from pubflow.sources.writers import write_new_table

#: Used where a file's XML declaration names no encoding.
DEFAULT_ENCODING = "UTF-8"


def read_xml_lines(spark: SparkSession, source: str, staging_path: str) -> DataFrame:
    """``file_name, line_no, text`` of every line of the XML files in ``source``, a file or a folder.

    Folders are searched at every depth. ``file_name`` is the file's full path,
    and each file is decoded as its own XML declaration says, which must be an
    encoding that writes ASCII characters as single bytes.

    The files are read once, into the new folder ``staging_path``: the order of
    lines is known only while a split is read, so it is stored with them.
    """
    raw = spark.read.option("recursiveFileLookup", True).text(source).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").cast("binary").alias("bytes"),
    )
    write_new_table(raw, staging_path)
    staged = spark.read.schema(raw.schema).parquet(staging_path)

    splits = staged.groupBy("file_name", "split").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "split", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    numbered = staged.join(offsets, ["file_name", "split"]).select("file_name", (F.col("position") + F.col("shift")).alias("line_no"), "bytes")

    declaration = F.regexp_extract(F.decode("bytes", "ISO-8859-1"), r"""^\W*<\?xml\s[^>]*?encoding\s*=\s*["']([A-Za-z0-9._-]+)["']""", 1)
    declared = numbered.where("line_no = 1").select("file_name", F.upper(F.nullif(declaration, F.lit(""))).alias("encoding"))
    text = F.expr(f"decode(bytes, coalesce(encoding, '{DEFAULT_ENCODING}'))")
    # A byte order mark is no part of the text.
    text = F.when(F.col("line_no") == 1, F.ltrim(text, F.lit("\ufeff"))).otherwise(text)
    return numbered.join(declared, "file_name").select(
        "file_name", "line_no", text.alias("text")
    ).to(DUMP_LINES_SCHEMA)
