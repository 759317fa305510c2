"""Running aggregates along an order, split so no single key fills one task.

A per-key window sends every row of a key to one task. Here the order
axis is first cut into buckets: a small table of per-bucket maxima gives
each bucket the maximum of all earlier buckets, and the fine-grained
window then runs per (key, bucket). A key with a large share of all rows
is thus spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _before(df, keys, order_col, value_col, bucket_width, out, agg, combine) -> DataFrame:
    b = "__bucket"
    with_b = df.withColumn(b, F.floor(F.col(order_col) / F.lit(bucket_width)))
    per_bucket = with_b.groupBy(*keys, b).agg(agg(value_col).alias("__bagg"))
    carry_w = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("__carry", agg("__bagg").over(carry_w)).drop("__bagg")
    joined = with_b.join(carry, [*keys, b], "inner")
    inner_w = Window.partitionBy(*keys, b).orderBy(F.col(order_col)).rangeBetween(Window.unboundedPreceding, -1)
    inner = agg(value_col).over(inner_w)
    return joined.withColumn(out, combine(F.col("__carry"), inner)).drop(b, "__carry")


def max_before(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    value_col: str,
    bucket_width: int,
    out: str,
) -> DataFrame:
    """Add ``out`` = max of ``value_col`` over rows of the same ``keys`` with a strictly smaller ``order_col``.

    ``order_col`` must be integral; ``bucket_width`` is in its units. Null
    values are skipped, so rows with a null value act as pure lookups. Null
    when no earlier row has a value.
    """
    return _before(df, keys, order_col, value_col, bucket_width, out, F.max, F.greatest)


def min_before(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    value_col: str,
    bucket_width: int,
    out: str,
) -> DataFrame:
    """As ``max_before``, with the minimum."""
    return _before(df, keys, order_col, value_col, bucket_width, out, F.min, F.least)
