"""Connected groups of alike items, without comparing all pairs inside large groups.

Items that may be alike share cells. In each cell one item is the hub, and the
others are compared with it first. That joins most of a large group at once.
Afterwards only pairs that are still in different groups are compared, so no link
that could change a group is lost, while links inside a group are not listed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubflow.operators.graph import min_label_components
from pubflow.sources.writers import written


def _groups(links: DataFrame) -> DataFrame:
    """``node, label``: the least item of each linked item's group."""
    ends = links.select(F.col("a").alias("group"), F.explode(F.array("a", "b")).alias("node"))
    return min_label_components(ends)


def connected(
    cells: DataFrame, measure: Callable[[DataFrame], DataFrame], enough: Column, possible: Callable[[str, str], str]
) -> DataFrame:
    """``node, label`` of every item that is linked to another; ``label`` is the least item of its group.

    ``cells`` holds ``hub, node`` and features of the node, the hub being a node of
    its own cell. ``measure`` adds ``score`` to pairs ``a, b``; those for which
    ``enough`` holds are linked. ``possible(x, y)`` is SQL over the cell rows ``x``
    and ``y``, each with its ``score`` against the hub, that is false only where the
    two cannot be alike.
    """
    stars = cells.where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b"))
    first = written(measure(stars), "hub_scores")
    links = first.where(enough).select("a", "b")
    labels = _groups(links)
    placed = written(
        cells.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        .join(first.select(F.col("a").alias("hub"), F.col("b").alias("node"), "score"), ["hub", "node"], "left"),
        "placed_cells",
    )
    hubs = placed.where("node = hub").select("hub", F.col("label").alias("main"))
    others = placed.where("node != hub").join(hubs, "hub")
    apart = others.where("label != main").alias("x").join(
        others.alias("y"),
        F.expr(f"x.hub = y.hub and x.label != y.label and (y.label = y.main or x.node < y.node) and {possible('x', 'y')}"),
    )
    pairs = apart.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    second = written(measure(pairs).where(enough).select("a", "b"), "cross_links")
    return labels if second.isEmpty() else _groups(links.unionByName(second))
