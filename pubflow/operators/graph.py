"""Graph algorithms over the author-paper incidence relation.

The co-author graph is never materialised as pairs: two authors are
linked exactly when they share a paper, so traversals alternate between
authors and papers over the (paper, author) relation. Its size grows with
authorships, not with the square of list lengths.

Each round is a few joins and aggregations; its result is stored below the
session's checkpoint folder, so a lost executor costs one round, not the
whole iteration, and the round's shuffle files can go at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pubflow.sources.writers import written


def min_label_components(incidence: DataFrame) -> DataFrame:
    """``node, label``: every node labelled with the least node of its connected component.

    ``incidence`` holds ``(group, node)`` rows; nodes sharing a group are
    linked, which a link from each to the group's least node states as well.
    Each round merges every node into the first of its neighbours and itself, in
    an order that differs by round, and keeps the links between what is left. That
    takes a fixed share of the nodes away, however they are linked, so all
    rounds together handle a small multiple of the first one's rows. Then the
    merges are followed from the last back to the first.
    """
    inc = incidence.select("group", "node")
    hubs = inc.groupBy("group").agg(F.min("node").alias("hub"))
    stars = written(inc.join(hubs, "group").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct(), "component_links")
    links, merges = stars.where("a != b"), []
    while not links.isEmpty():
        order = F.xxhash64(F.lit(len(merges)), "b")
        ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l")).select("l.*")
        first = ends.groupBy(F.col("a").alias("node")).agg(F.min(F.struct(order.alias("order"), F.col("b").alias("into"))).alias("first"))
        own = F.struct(F.xxhash64(F.lit(len(merges)), "node").alias("order"), F.col("node").alias("into"))
        merged = written(first.select("node", F.least("first", own)["into"].alias("into")), "component_merges")
        merges.append(merged)
        a, b = (merged.select(F.col("node").alias(x), F.col("into").alias(f"{x}_into")) for x in "ab")
        moved = links.join(a, "a").join(b, "b").where("a_into != b_into")
        links = written(moved.select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b")).distinct(), "component_links")
    nodes = stars.select(F.col("b").alias("node")).distinct()
    if not merges:
        return nodes.withColumn("label", F.col("node"))
    ends = merges.pop()
    while merges:
        later = ends.select(F.col("node").alias("into"), F.col("into").alias("end"))
        ends = written(merges.pop().join(later, "into", "left").select("node", F.coalesce("end", "into").alias("into")), "component_ends")
    least = ends.groupBy("into").agg(F.min("node").alias("label"))
    found = ends.join(least, "into").select("node", "label")
    return nodes.join(found, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bfs_distances(incidence: DataFrame, source: str | int) -> DataFrame:
    """``node, distance``: fewest links from ``source`` to every node it reaches.

    One level per round: the nodes that share a group with the last level. Those
    found earlier can only lie in the last two levels, so a round reads no
    others, and each level is stored once.
    """
    inc = written(incidence.select("group", "node").distinct(), "distance_groups")
    levels = [written(inc.where(F.col("node") == source).select("node", F.lit(0).alias("distance")).distinct(), "distance_level")]
    while not levels[-1].isEmpty():
        groups = inc.join(levels[-1], "node", "left_semi").select("group").distinct()
        found = inc.join(groups, "group", "left_semi").select("node").distinct()
        levels.append(written(
            found.join(_union_all(levels[-2:]), "node", "left_anti").withColumn("distance", F.lit(len(levels))), "distance_level"
        ))
    return _union_all(levels)


def neighbour_lists(ends: DataFrame) -> DataFrame:
    """``b, neighbours``: the nodes ``a`` next to each ``b`` in ``ends`` (``a, b``). Long lists are spread over several rows."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            b = batch["b"].to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.concatenate((np.ones(min(len(b), 1), bool), b[1:] != b[:-1])))
            neighbours = pa.ListArray.from_arrays(pa.array(np.append(starts, len(b)), pa.int32()), batch["a"])
            yield pa.RecordBatch.from_arrays([batch["b"].take(pa.array(starts)), neighbours], ["b", "neighbours"])

    a, b = (ends.schema[name].dataType.simpleString() for name in "ab")
    return ends.repartition("b").sortWithinPartitions("b").select("a", "b").mapInArrow(gather, f"b {b}, neighbours array<{a}>")


def pagerank(links: DataFrame, nodes: DataFrame, damping: float = 0.85, tolerance: float = 0.005) -> DataFrame:
    """``node, rank`` of every node of an undirected graph; ranks sum to 1.

    ``links`` holds each link once as ``a, b``, ``nodes`` every ``node`` once. A node
    passes ``damping`` of its rank to its neighbours in equal shares, one without
    neighbours to all nodes; what is left is dealt out evenly. Every rank is within
    ``tolerance`` of the exact one, as a share of it.

    Nodes without neighbours all have the same rank, which has a closed form. For
    the others each round sums over neighbours once. They are stored as lists, so a
    round moves and sorts one row per node instead of one per link. As the links have no
    direction, the rounds' results can be combined by Chebyshev's recurrence,
    which needs about a third of the rounds of plain repetition. The largest
    change of a round bounds the distance from the exact ranks.
    """
    ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l")).select("l.*")
    lists = written(neighbour_lists(ends), "rank_neighbours")
    known = lists.groupBy(F.col("b").alias("node")).agg(F.sum(F.size("neighbours")).alias("degree"))
    degrees = written(nodes.join(known, "node", "left"), "rank_degrees")
    n, lone, both_ends = degrees.agg(F.count(F.lit(1)), F.count_if(F.col("degree").isNull()), F.sum("degree")).first()
    if n == 0:
        return degrees.select("node", F.lit(0.0).alias("rank"))
    base = (1 - damping) / n / (1 - damping * lone / n)

    # The state is rank per neighbour; a first guess gives every neighbour the same.
    linked = degrees.where("degree is not null")
    guess = (1 - base * lone) / (both_ends or 1)
    state = linked.select("node", "degree", F.lit(guess).alias("now"), F.lit(guess).alias("last"))
    weight = 1.0
    while True:
        given = lists.join(state.select(F.col("node").alias("b"), "now"), "b").select(F.explode("neighbours").alias("node"), "now")
        received = given.groupBy("node").agg(F.sum("now").alias("received"))
        step = (base + damping * F.col("received")) / F.col("degree")
        moved = state.join(received, "node").withColumn("step", step)
        # The round's own write reports how far it moved, so no further pass is needed.
        progress = Observation()
        moved = moved.observe(progress, F.max(F.abs(F.col("step") - F.col("now"))).alias("change"), F.min("step").alias("least"))
        state = written(moved.select(
            "node", "degree", (F.lit(weight) * (F.col("step") - F.col("last")) + F.col("last")).alias("now"), F.col("now").alias("last"), "step"
        ), "rank_state")
        change, least = progress.get["change"], progress.get["least"]
        # A round brings any two states nearer by the damping factor, so this bounds what is still missing.
        if change is None or change * damping / (1 - damping) <= tolerance * (least - change * damping / (1 - damping)):
            break
        weight = 1 / (1 - damping**2 / 2) if weight == 1 else 1 / (1 - damping**2 * weight / 4)
    return degrees.join(state.select("node", "step"), "node", "left").select(
        "node", F.coalesce(F.col("step") * F.col("degree"), F.lit(base)).alias("rank")
    )
