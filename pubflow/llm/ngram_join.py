"""Link texts whose word shingles overlap, and group linked texts.

Two texts are linked if the Jaccard similarity of their shingle sets reaches a
bound. Sets of that similarity must agree early in any common order of shingles,
so only a prefix of each set, rarest shingles first, is indexed. Rare shingles
are indexed alone. Frequent ones are dealt into classes and indexed in pairs of
one class, for which the prefix is longer: each class needs one shingle more.
Candidates that share an entry are verified on their whole sets.

Before that, sets that cannot have a partner are put aside. Their shingles with
the lowest hashes are compared with those of all other sets: a text with too few
shared ones among them has no partner. Equal sets take part once.

Sets and shingles are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubflow.llm.linking import connected
from pubflow.llm.shingles import shingle_sets, spread
from pubflow.sources.writers import written

#: Words in a shingle, and the least similarity of linked texts in percent.
WIDTH = 5
PERCENT = 80

#: Shingles that so many sets hold are frequent.
FREQUENT = 20

#: Frequent shingles of a set's prefix in one class, about.
PER_CLASS = 4


def missing(n: int, percent: int) -> int:
    """Shingles of a set of ``n`` that a linked set can lack, at most."""
    return n - -(-percent * n // 100)


def set_id(tokens: np.ndarray) -> int:
    """The hash of a whole set."""
    return int(spread(spread(tokens) + np.uint64(len(tokens))).sum(dtype=np.uint64).view(np.int64)) if len(tokens) else 0


def token_sets(docs: DataFrame, width: int, percent: int, all_tokens: bool) -> DataFrame:
    """``row, doc_id, set_id, n, tokens`` of each row; ``tokens`` is null where its task has given the set before.

    Without ``all_tokens`` they are those with the lowest hashes: as many as a
    linked set can lack and an eighth of the set more.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: set[int] = set()
        for batch in batches:
            found = shingle_sets(batch["text"], width)
            ids = [set_id(s) for s in found]
            kept: list[np.ndarray | None] = []
            for k, s in zip(ids, found):
                size = len(s) if all_tokens else min(len(s), missing(len(s), percent) + len(s) // 8 + 1)
                kept.append(None if k in given else s[:size].view(np.int64))
                given.add(k)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], pa.array(ids, pa.int64()), pa.array([len(s) for s in found], pa.int64()),
                 pa.array(kept, pa.list_(pa.int64()))],
                ["row", "doc_id", "set_id", "n", "tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("row", "doc_id", "text")
    return rows.mapInArrow(sets, f"row long, doc_id {kind}, set_id long, n long, tokens array<long>")


def with_partners(rows: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """``set_id`` of the sets that hold enough shared shingles among those with the lowest hashes.

    Forty bits of each hash are compared, which makes the shuffle smaller. Chance
    hits let a few more sets through; these find no partner later.
    """
    short = lambda name: F.shiftrightunsigned(name, 24)
    lowest = token_sets(rows, width, percent, all_tokens=False)
    held = lowest.select(short("set_id").alias("set"), F.explode("tokens").alias("token")).select("set", short("token").alias("token"))
    # Spark adds these conditions to a join's side. With them in place, both uses of the rows share one shuffle.
    held = held.where("token is not null and set is not null").repartition("token").distinct()
    shared = held.groupBy("token").agg(F.min("set").alias("lo"), F.max("set").alias("hi")).where("lo != hi")
    counts = held.join(shared.select("token"), "token").groupBy("set").agg(F.count(F.lit(1)).alias("shared"))
    lacking = F.col("n") - F.ceil(F.col("n") * percent / 100)
    needed = F.least("n", lacking + F.floor(F.col("n") / 8) + 1) - lacking
    sizes = members.groupBy("set_id").agg(F.first("n").alias("n")).select("set_id", short("set_id").alias("set"), needed.alias("needed"))
    return sizes.join(counts, "set").where("shared >= needed").select("set_id")


def index_entries(sets: DataFrame, percent: int) -> DataFrame:
    """``entry, node, n, shared`` from rows ``set_id, n, found``, the shared shingles as ``(df, token)`` in order."""

    def classes(n: float) -> int:
        return 1 << max(0, int(np.log2(max(n / (4 * PER_CLASS), 1))))

    def entries(n: int, df: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        need = missing(n, percent) + 1 - (n - len(tokens))
        rare = int((df < FREQUENT).sum())
        found = [tokens[: min(rare, need)]]
        frequent = tokens[rare:]
        if need > rare:
            # A partner may be a quarter larger and then deals its shingles into more classes.
            for count in {classes(n), classes(n * 100 / percent)}:
                dealt = (frequent >> np.uint64(20)) % np.uint64(count)
                repeats = np.ones(len(dealt), np.int64)
                repeats[np.unique(dealt, return_index=True)[1]] = 0
                upto = int(np.searchsorted(np.cumsum(repeats), need - rare)) + 1
                for c in range(count):
                    own = frequent[:upto][dealt[:upto] == c]
                    a, b = np.triu_indices(len(own), 1)
                    low, high = np.minimum(own[a], own[b]), np.maximum(own[a], own[b])
                    found.append(spread(low) + high)
        return np.unique(np.concatenate(found)).view(np.int64)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, n, found in zip(batch["node"].to_pylist(), batch["n"].to_pylist(), batch["found"]):
                df = found.values.field("df").to_numpy()
                tokens = found.values.field("token").to_numpy().view(np.uint64)
                own = entries(n, df, tokens)
                same = lambda value: pa.array(np.full(len(own), value, np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(own), same(node), same(n), same(len(tokens))], ["entry", "node", "n", "shared"])

    return sets.select(F.col("set_id").alias("node"), "n", "found").mapInArrow(index, "entry long, node long, n long, shared long")


def linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """``node, label`` of every set that is linked to another; ``sets`` holds ``set_id, n, tokens`` once per set."""
    tokens = sets.select("set_id", "n", F.explode("tokens").alias("token"))
    frequency = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    found = tokens.join(frequency, "token").groupBy("set_id", "n").agg(F.array_sort(F.collect_list(F.struct("df", "token"))).alias("found"))
    lacking = F.col("n") - F.ceil(F.col("n") * percent / 100)
    entries = written(index_entries(found.where(F.col("n") - F.size("found") <= lacking), percent), "index_entries")
    # The set with the fewest shingles of its own is the likeliest to be near all others.
    hubs = entries.groupBy("entry").agg(F.min(F.struct(F.expr("n - shared"), "node")).alias("hub"), F.count(F.lit(1)).alias("sets"))
    cells = written(
        entries.join(hubs.where("sets > 1"), "entry").select(F.col("hub.node").alias("hub"), "node", "n", "shared").distinct(), "set_cells"
    )

    def measure(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("set_id").alias("a"), F.col("n").alias("a_n"), F.col("tokens").alias("a_tokens"))
        right = sets.select(F.col("set_id").alias("b"), F.col("n").alias("b_n"), F.col("tokens").alias("b_tokens"))
        common = F.size(F.array_intersect("a_tokens", "b_tokens")).cast("long")
        return pairs.join(left, "a").join(right, "b").select("a", "b", F.expr("a_n + b_n").alias("sizes"), common.alias("score"))

    def possible(x: str, y: str) -> str:
        # Shared shingles lie in the hub's set or outside it; neither part can exceed the smaller of the two.
        most = f"least({x}.score, {y}.score) + least({x}.shared - {x}.score, {y}.shared - {y}.score)"
        return f"{100 + percent} * ({most}) >= {percent} * ({x}.n + {y}.n)"

    return connected(cells, measure, F.expr(f"{100 + percent} * score >= {percent} * sizes"), possible)


def group_similar(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, row, group`` of every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id that links lead to, the row's own included,
    ``row`` a hash of id and text, and ``group`` a name of the group. Texts without words have no shingles and no
    links. Null ids take part, but are never the smallest unless a group has no
    other. Rows that repeat an id are texts of their own. An empty table gives an
    empty result.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    members = written(token_sets(rows, width, percent, all_tokens=False).drop("tokens"), "set_members")
    likely = with_partners(rows, members, width, percent)
    chosen = members.groupBy("set_id").agg(F.min("row").alias("row")).join(likely, "set_id").select("row")
    again = token_sets(rows.join(chosen, "row", "left_semi"), width, percent, all_tokens=True).where("tokens is not null")
    sets = written(again.select("set_id", "n", "tokens").dropDuplicates(["set_id"]), "likely_sets")
    labels = linked_sets(sets, percent).withColumnRenamed("node", "set_id")
    grouped = members.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    least = grouped.where("n > 0").groupBy("label").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "label", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"), "row",
        F.col("label").alias("group"),
    )


def keep_one(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` from each group of near duplicates, that of the smallest id; texts without words all stay.

    Rows equal in id and text count as one.
    """
    groups = group_similar(docs)
    first = groups.where("n_shingles > 0").groupBy("group").agg(F.min(F.struct("doc_id", "row")).alias("kept")).select("kept.row")
    kept = first.unionByName(groups.where("n_shingles = 0").select("row")).withColumnRenamed("row", "__row")
    rows = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    return rows.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).select(*docs.columns)
