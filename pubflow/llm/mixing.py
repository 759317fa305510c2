"""Mix the documents of many sources to target weights by systematic sampling.

Every source gets a share of all words by weight, but never more than a few
times its own size; what it cannot take is shared again among the others. A
source's documents are then laid in a row, each as long as its expected number
of copies, and a document is emitted once per whole number that its stretch
crosses. One offset per source shifts the row, so each document's chance is
exactly its expectation and the total stays within one document of the target
wherever documents of like size stand together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pubflow.llm.text import WORD, matches, whole
from pubflow.sources.writers import written

#: Documents of a source and size class are spread over so many slots, so that no task gets a large source whole.
SLOTS = 256

_KEYS = ["__unnamed", "__source", "__class", "__slot"]


def word_count(text: Column) -> Column:
    """Words of the whole text; 0 for null."""
    return matches(whole(text), WORD).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3.0) -> DataFrame:
    """Add ``target`` to one row per source with ``__unnamed, __source, source_size``.

    Sources take the weights in turn, by name, the null source last. The targets
    add up to the total size. With sources sorted by how soon their limit of
    ``max_repeats`` times their size binds, the level at which weight turns into
    words is the greatest that any number of limited sources leaves for the rest.
    The window runs over one short row per source.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy("__unnamed", "__source")
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")
    )
    limit = F.col("source_size") * F.lit(float(max_repeats))
    ranked = totals.withColumn("__weight", weight).withColumn("__limit", limit)
    by_limit = Window.orderBy(F.col("__limit") / F.col("__weight"), "__unnamed", "__source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(0, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("__limit").over(before), F.lit(0.0))
    ) / F.sum("__weight").over(onwards)
    return (
        ranked.withColumn("__level", level)
        .withColumn("target", F.least("__limit", F.max("__level").over(everything) * F.col("__weight")))
        .drop("__weight", "__limit", "__level")
    )


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3.0, seed: int = 7
) -> DataFrame:
    """Add ``size, source_size, target, copies, taken`` to every row of ``docs`` (``doc_id, text, source, ...``).

    ``copies`` is how often the mix holds the document and ``taken`` the words it
    so gives. The same rows and seed give the same copies, in any order and
    partitioning. Null and empty texts have size 0; they are sampled like others
    and give no words. Rows that repeat an id are documents of their own. Other
    columns pass through, but one named like a result is replaced by it. An empty
    table gives an empty result.
    """
    results = ["size", "source_size", "target", "copies", "taken"]
    shuffled = F.xxhash64("doc_id", "text", F.lit(seed))
    laid = (
        docs.withColumn("size", word_count(F.col("text")))
        .withColumn("__hash", shuffled)
        .withColumn("__unnamed", F.col("source").isNull())
        .withColumn("__source", F.coalesce(F.col("source").cast("string"), F.lit("")))
        .withColumn("__class", F.floor(F.log2(F.col("size") + F.lit(1.0)) * 4).cast("int"))
        .withColumn("__slot", F.pmod("__hash", F.lit(SLOTS)).cast("int"))
    )
    strata = written(
        laid.groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("__rows"), F.sum("size").alias("__words")), "mix_strata"
    )
    totals = strata.groupBy("__unnamed", "__source").agg(F.sum("__words").alias("source_size"))
    earlier = (
        Window.partitionBy("__unnamed", "__source").orderBy("__class", "__slot").rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = written(
        strata.withColumn("__before", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)))
        .join(source_targets(totals, weights, max_repeats), ["__unnamed", "__source"])
        .drop("__rows", "__words"),
        "mix_places",
    )
    place = F.col("__before") + F.row_number().over(Window.partitionBy(*_KEYS).orderBy("size", "__hash", "doc_id"))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64("__unnamed", "__source", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    crossed = F.floor(F.col("__place") * share + offset) - F.floor((F.col("__place") - 1) * share + offset)
    kept = [c for c in docs.columns if c not in results]
    return (
        laid.drop("source_size", "target", "copies", "taken")
        .join(placed, _KEYS)
        .withColumn("__place", place)
        .withColumn("copies", crossed.cast("int"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select(*kept, *results)
    )


def mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: float = 3.0, seed: int = 7) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``plan_mix`` says, with the columns of ``docs``."""
    times = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    plan = plan_mix(docs, weights, max_repeats, seed)
    return plan.where("copies > 0").withColumn("__copy", times).select(*docs.columns)
