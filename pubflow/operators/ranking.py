"""Top-k, overall and per group.

Overall top-k is ``orderBy(...).limit(k)``, which Spark runs as a
per-partition bounded heap followed by a merge of k rows per partition
(TakeOrderedAndProject): no global sort. Per-group top-k filters
``row_number() <= k``; Spark inserts a partial group limit before the
shuffle, so each map task forwards at most k rows per group and a hot
group never brings all its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` (give a total order)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
