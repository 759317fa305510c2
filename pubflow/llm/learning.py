"""Labelled samples of a stated size, on which the classifiers are trained."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubflow.llm.text import whole
from pubflow.sources.writers import written


def fold(doc_id: Column, folds: int = 3) -> Column:
    """The fold of a document: its id's checksum modulo ``folds``; a null id is in fold 0."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)), F.lit(0)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, hold_out: int | None = None) -> DataFrame:
    """``doc_id, text, label`` of at most ``rows`` labelled documents, written once.

    The choice follows a hash of the id, so it is the same in every run. It is made
    on the narrow label table; texts are joined afterwards. Rows with a null id or
    label take no part, nor does fold ``hold_out``.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if hold_out is not None:
        known = known.where(fold(F.col("doc_id")) != hold_out)
    chosen = (
        known.groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    texts = docs.select("doc_id", whole(F.col("text")).alias("text"))
    return written(texts.join(written(chosen, "label_choice"), "doc_id"), "labelled_sample")
