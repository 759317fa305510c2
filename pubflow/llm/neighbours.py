"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

Vectors get one more component that makes them equally long, so that the largest
inner product belongs to the smallest distance. Each table projects them on a few
random directions and cuts the projections into steps; equal steps share a bucket.
A query visits its own bucket and those one step aside in some directions, in the
order of their estimated chance to hold a neighbour, which falls with the squared
distance to the steps' borders. Candidates are ranked on the original vectors.

Vectors are hashed in bands of similar length, each scaled by its own longest, so
that a few long ones do not squeeze the others together. Those of thinly filled
bands are compared with every query. A query that has found too few rows visits
all neighbouring buckets, and if need be it is compared with all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pubflow.sources.writers import written

#: Hash tables, directions in each, the width of a step and the buckets that a query visits in each table.
TABLES, DIRECTIONS, STEP, PROBES = 8, 4, 1.5, 12

#: Bands in which a vector's length doubles, and the vectors from which a band is hashed.
BANDS, LEAST_HASHED = 2, 256

#: The bucket of vectors and queries that are all compared with each other.
COMMON = -1

#: Vectors and queries of a bucket that meet in one task, at most about; larger buckets are split.
BLOCK = 4096


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id whose vector is neither null nor zero, has only finite components and the usual length."""
    value = F.col("vector").cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    good = vectors.select("vec_id", value.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    )
    usual = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("vector") == (usual["n"] if usual else 0))


def buckets(vectors: DataFrame, longest: dict[int, float], dimensions: int, probes: int = 0, seed: int = 11) -> DataFrame:
    """``bucket, vec_id, vector`` of every bucket that a vector lies in or, with ``probes``, visits as a query.

    ``longest`` gives the greatest length in each hashed band. A vector lies in its
    own ``band``; a query visits ``probes`` buckets of each table in every band.
    """
    steps = np.array(list(product((-1, 0, 1), repeat=DIRECTIONS)))
    numbers = np.array(sorted(longest))
    lengths = np.array([longest[band] for band in sorted(longest)])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(seed)
        directions = random.normal(size=(TABLES, dimensions + 1, DIRECTIONS))
        offsets = random.uniform(0, STEP, (TABLES, DIRECTIONS))
        for batch in batches:
            if not len(batch):
                continue
            values = np.array(batch["vector"].flatten()).reshape(len(batch), dimensions)
            if probes:
                values = values / np.abs(values).max(axis=1, keepdims=True)
                full = np.hstack([values / np.linalg.norm(values, axis=1, keepdims=True), np.zeros((len(batch), 1))])
                band = np.arange(len(numbers))[None, :]
            else:
                band = np.searchsorted(numbers, batch["band"].to_numpy())[:, None]
                scaled = values / lengths[band]
                full = np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))])
            for table in range(TABLES):
                place = (full @ directions[table] + offsets[table]) / STEP
                cell = np.floor(place).astype(np.int64)[:, None, :]
                if probes:
                    inside = place - np.floor(place)
                    cost = np.stack([inside, np.zeros_like(inside), 1 - inside], 2) ** 2
                    total = sum(cost[:, k, steps[:, k] + 1] for k in range(DIRECTIONS))
                    cell = cell + steps[np.argsort(total, axis=1, kind="stable")[:, :probes]]
                code = table + TABLES * ((cell + 512) @ (1024 ** np.arange(DIRECTIONS)))
                code = (code[:, :, None] + (band[:, None, :] << 44)).reshape(len(batch), -1)
                rows = np.repeat(np.arange(len(batch)), code.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(code.ravel()), batch["vec_id"].take(pa.array(rows)), batch["vector"].take(pa.array(rows))],
                    ["bucket", "vec_id", "vector"],
                )

    return vectors.mapInArrow(hashed, "bucket long, vec_id long, vector array<double>")


def in_common(vectors: DataFrame) -> DataFrame:
    """``bucket, vec_id, vector`` with every vector in the common bucket."""
    return vectors.select(F.lit(COMMON).cast("long").alias("bucket"), "vec_id", "vector")


def compared(stored: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score``: the ``k`` nearest of each query in every block of the buckets that it visits."""
    parts = lambda table, name: table.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))
    split = written(parts(stored, "blocks").join(parts(probes, "query_blocks"), "bucket"), "bucket_blocks")

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its own kind, next to every block of the other kind."""
        block = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int")
        return table.join(split, "bucket").select(
            "bucket", "vec_id", "vector", block.alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        ).select("bucket", "blocks", "query_blocks", "vec_id", "vector")

    def rank(own: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if own.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        own = own.sort_values("vec_id")
        ids, query_ids = own["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        scores = np.stack(queries["vector"].to_list()) @ np.stack(own["vector"].to_list()).T
        scores[query_ids[:, None] == ids[None, :]] = -np.inf
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        found = pd.DataFrame({
            "query_id": np.repeat(query_ids, best.shape[1]), "vec_id": ids[best].ravel(), "score": np.take_along_axis(scores, best, 1).ravel(),
        })
        return found[found["score"] > -np.inf]

    keys = ["bucket", "blocks", "query_blocks"]
    return (
        dealt(stored, "blocks", "query_blocks").groupBy(*keys)
        .cogroup(dealt(probes, "query_blocks", "blocks").groupBy(*keys))
        .applyInPandas(rank, "query_id long, vec_id long, score double")
    )


def search(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found of each query among all other rows.

    ``vectors`` holds ``vec_id, vector``; other columns are left out. Rows that
    repeat an id count once, with the least of their vectors. Ties go to the smaller
    id. A query gets fewer than ``k`` rows only where there are no more. Without
    usable vectors the result is empty.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    band = F.when((norm > 0) & (norm < float("inf")), F.floor(F.log2(norm) * BANDS + 0.5))
    once = usable(vectors).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows = written(once.withColumn("norm", norm).withColumn("band", band), "usable_vectors")
    bands = rows.groupBy("band").agg(F.max("norm").alias("longest"), F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("size")).collect()
    longest = {b["band"]: b["longest"] for b in bands if b["band"] is not None and b["n"] >= LEAST_HASHED}
    dimensions, wanted = max([b["size"] for b in bands], default=1), min(k, sum(b["n"] for b in bands) - 1)
    hashed = F.coalesce(F.col("band").isin(list(longest)), F.lit(False))
    stored = written(buckets(rows.where(hashed), longest, dimensions).unionByName(in_common(rows.where(~hashed))), "vector_buckets")
    queries = rows.where(is_query)

    def visited(some: DataFrame, probes: int) -> DataFrame:
        return compared(stored, written(buckets(some, longest, dimensions, probes).unionByName(in_common(some)), "query_buckets"), k)

    # The same pair can be found in several buckets, with scores that differ in the last bit.
    merged = lambda pairs: written(pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), "found_pairs")
    found = merged(visited(queries, PROBES))
    for further in (lambda some: visited(some, 3**DIRECTIONS), lambda some: compared(in_common(rows), in_common(some), k)):
        served = found.groupBy(F.col("query_id").alias("vec_id")).count().where(F.col("count") >= wanted)
        lacking = written(queries.join(served, "vec_id", "left_anti"), "lacking_queries")
        if lacking.isEmpty():
            break
        found = merged(found.unionByName(further(lacking)))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
