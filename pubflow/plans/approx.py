"""Approximate summaries with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubflow.operators.ranking import top_k
from pubflow.plans.authors import paper_authorships
from pubflow.plans.collaboration import collaborator_counts

# log2 of the HLL sketch's register count: 2^16 registers give about 0.4% relative
# standard error, and the sketch counts small sets exactly before switching to registers.
DISTINCT_LG_K = 16
# Percentile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_authors_per_decade(articles: DataFrame, inproceedings: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct authors per kind and decade, from mergeable HLL sketches.

    Sketches combine map-side, so each task ships one bounded sketch per
    group however many authorships it read.
    """
    au = paper_authorships(articles, inproceedings).where(F.col("decade").isNotNull())
    sketch = F.hll_sketch_agg("author", lg_k)
    return au.groupBy("kind", "decade").agg(sketch.alias("s")).select(
        "kind", "decade", F.round(F.hll_sketch_estimate("s")).cast("bigint").alias("authors_est")
    )


def approx_top_authors(articles: DataFrame, inproceedings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` authors with most papers of either kind.

    Counts are exact: a per-author count combines map-side, so it costs one
    shuffle of distinct names, and the bounded top-k merge avoids a sort;
    exact counts meet any stated error bound.
    """
    counts = paper_authorships(articles, inproceedings).groupBy("author").agg(F.count(F.lit(1)).alias("papers_est"))
    return top_k(counts, [F.col("papers_est").desc(), F.col("author").asc()], k)


def approx_collaborator_quantiles(articles: DataFrame, inproceedings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of distinct collaborators per decade, from percentile sketches."""
    counts = collaborator_counts(articles, inproceedings)
    q = F.percentile_approx("collaborators", [0.5, 0.9], accuracy)
    return counts.groupBy("decade").agg(q.alias("q")).select(
        "decade", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90")
    )
