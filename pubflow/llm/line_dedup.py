"""Remove lines that an earlier line already says, word for word or nearly so.

Lines are normalised, and equal ones count as one. Two different lines are alike
if few words need to be edited to turn one into the other. An edit touches at most
two pairs of neighbouring words, so alike lines keep most of their pairs in common.
If the pairs of every line are put in the same order, the first common one comes
early in both lines, and only the early pairs are indexed. No alike lines are
missed, whatever the order; one that puts rare pairs first brings few strangers
together. Long lines share pairs with very many strangers, so runs of three words
take the place of their pairs. The edit distance of candidates is verified, alike
lines form connected groups, and the first occurrence of each group stays. Lines
are split, hashed and indexed with array operations, many at a time; Spark sorts,
joins and compares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubflow.llm.line_codes import CODES, KEY_BITS, LONG, SKETCH, different_pairs, first_runs, text_lines, word_codes
from pubflow.llm.linking import connected
from pubflow.sources.writers import written

#: Two lines are alike if at most this share of the longer one's words, in percent, needs to be edited.
EDITED = 20

#: Lines with fewer words are alike only if they are equal, as an edit is too much for them and for one that is a word longer.
LEAST_EDITED_WORDS = 100 // EDITED - 1


def occurrences(docs: DataFrame) -> DataFrame:
    """``row, doc_id, place, id, n, odd_a, odd_b, odd_c, odd_d, letters`` of every line of ``docs`` (``row, doc_id, text``) with a word."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, found in text_lines(batch["text"]):
                own = [batch[name].take(pa.array(texts)) for name in ("row", "doc_id")]
                yield pa.RecordBatch.from_arrays([*own, *found.columns], ["row", "doc_id", *found.schema.names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("row", "doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        lines, f"row long, doc_id {kind}, place int, id long, n int, {' long, '.join(SKETCH)} long, letters binary"
    )


def word_commonness(lines: DataFrame) -> np.ndarray:
    """Twice the binary logarithm of how often each word code occurs in ``lines``; the codes' number is fixed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(CODES, np.int64)
        for batch in batches:
            uses += np.bincount(word_codes(batch["letters"])[0], minlength=CODES)
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(uses[used])], ["code", "uses"])

    total = lines.select("letters").mapInArrow(count, "code long, uses long").groupBy("code").agg(F.sum("uses").alias("uses")).toArrow()
    commonness = np.zeros(CODES, np.uint8)
    commonness[total["code"].to_numpy()] = np.minimum(2 * np.log2(total["uses"].to_numpy()), 63).astype(np.uint8)
    return commonness


def meetings(lines: DataFrame) -> DataFrame:
    """``hub, node`` of lines that share an early run of words; the hub is one of them and its own node too.

    A line of ``n`` words can lack at most ``width * EDITED`` percent of ``n`` runs of
    ``width`` words in an alike line, be it the longer or the shorter one. One run
    more is indexed. Lines meet by pairs if neither has more than ``LONG`` words, else
    by runs of three; those that can be alike to both kinds are indexed by both.
    Sorted by run, the index is read once, and only the current run's hub is kept.
    """
    commonness = word_commonness(lines)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch["n"].to_numpy()
            for width, held in ((2, n <= LONG), (3, 100 * n >= (100 - EDITED) * LONG)):
                chosen = batch.filter(pa.array(held))
                keys, line = first_runs(chosen["letters"], commonness, width, width * EDITED)
                yield pa.RecordBatch.from_arrays([pa.array(keys), chosen["id"].take(pa.array(line))], ["key", "node"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, hub = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, nodes = batch["key"].to_numpy(), batch["node"].to_numpy()
            new = np.concatenate(([keys[0] != key], keys[1:] != keys[:-1]))
            begin = np.maximum.accumulate(np.where(new, np.arange(len(keys)), -1))
            hubs = np.where(begin < 0, hub, nodes[begin])
            key, hub = keys[-1], hubs[-1]
            own = np.unique(hubs[~new])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate((hubs[~new], own))), pa.array(np.concatenate((nodes[~new], own)))], ["hub", "node"]
            )

    keyed = lines.select("id", "n", "letters").mapInArrow(index, "key long, node long").repartition("key")
    # One number is sorted much faster than two columns: the run's key, then the first bits of the line's id.
    order = F.shiftleft("key", 64 - KEY_BITS).bitwiseOR(F.shiftrightunsigned("node", KEY_BITS))
    return keyed.sortWithinPartitions(order).mapInArrow(meet, "hub long, node long").distinct()


def comparable(lines: DataFrame) -> DataFrame:
    """``id, text, pairs`` of ``lines``: the text has a letter for each word, and ``pairs`` holds the different word pairs."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["id"], batch["letters"], different_pairs(batch["letters"])], ["id", "letters", "pairs"])

    found = lines.select("id", "letters").mapInArrow(pairs, "id long, letters binary, pairs array<int>")
    return found.select("id", F.decode("letters", "UTF-16BE").alias("text"), "pairs")


def possible(x: str, y: str) -> str:
    """SQL that is false only where the lines ``x`` and ``y`` cannot be alike, by their lengths and parities."""
    most = f"{EDITED} * greatest({x}.n, {y}.n)"
    halves = [(f"({x}.{whole} ^ {y}.{whole})", f"coalesce({x}.{half} ^ {y}.{half}, 0)") for whole, half in zip(SKETCH[:2], SKETCH[2:])]
    differing = " + ".join(f"bit_count({half}) + bit_count({whole} ^ {half})" for whole, half in halves)
    return f"100 * abs({x}.n - {y}.n) <= {most} and 50 * ({differing}) <= {most}"


def alike(lines: DataFrame) -> DataFrame:
    """``node, label`` of different lines that are alike; ``lines`` holds ``id, n, odd_a, odd_b, odd_c, odd_d, letters`` once per line."""
    sketch = ["n", *SKETCH]
    met = written(meetings(lines), "line_meetings")
    cells = met.join(lines.select(F.col("id").alias("node"), *sketch), "node").select("hub", "node", *sketch)

    def measure(pairs: DataFrame) -> DataFrame:
        a, b = (lines.select(F.col("id").alias(x), F.struct(*sketch).alias(f"{x}_line")) for x in "ab")
        near = written(pairs.join(a, "a").join(b, "b").where(possible("a_line", "b_line")).select("a", "b"), "near_lines")
        ids = near.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        known = written(comparable(lines.join(ids, "id", "left_semi")), "near_texts")
        a, b = (known.select(F.col("id").alias(x), F.col("text").alias(f"{x}_text"), F.col("pairs").alias(f"{x}_pairs")) for x in "ab")
        most = f"cast(floor({EDITED} * greatest(length(a_text), length(b_text)) / 100) as int)"
        # Counting the pairs that one line lacks costs far less than the edit distance of two long strangers.
        lacking = f"100 * size(array_except(a_pairs, b_pairs)) > {2 * EDITED} * length(a_text)"
        # Most alike lines differ in few words, which a search for few edits finds much sooner.
        edits = f"coalesce(nullif(levenshtein(a_text, b_text, cast({most} div 8 as int)), -1), levenshtein(a_text, b_text, {most}))"
        score = F.expr(f"case when {lacking} then -1 else {edits} end")
        return near.join(a, "a").join(b, "b").select("a", "b", score.alias("score"))

    return connected(cells, measure, F.col("score") >= 0, possible)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``doc_id, text, ...``) without its repeated lines, and ``removed``, how many they were.

    The occurrence in the smallest id, then the first in the text, stays. Null
    texts stay null. Rows equal in id and text count as one document and lose the
    same lines. Other columns pass through; one named ``removed`` is replaced. An
    empty table gives an empty result.
    """
    rows = docs.drop("removed").withColumn("__row", F.xxhash64("doc_id", "text"))
    lines = written(occurrences(rows.select(F.col("__row").alias("row"), "doc_id", "text")), "lines")
    found = lines.select("id", "doc_id", "row", "place")
    place = F.struct("doc_id", "row", "place")
    each = found.groupBy("id").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    long_enough = lines.where(F.col("n") >= LEAST_EDITED_WORDS).select("id", "n", *SKETCH, "letters")
    labels = alike(written(long_enough.dropDuplicates(["id"]), "different_lines")).withColumnRenamed("node", "id")
    grouped = each.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    groups = grouped.groupBy("label").agg(F.min("first").alias("kept"), F.max("last").alias("last")).where("kept != last")
    repeated = written(grouped.join(groups.select("label", "kept"), "label").select("id", "kept"), "repeated_lines")
    gone = found.join(repeated, "id").where(~place.eqNullSafe(F.col("kept"))).groupBy(F.col("row").alias("__row")).agg(
        F.collect_set("place").alias("__gone")
    )
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains("__gone", k)), "\n")
    names = [c for c in docs.columns if c != "removed"]
    return rows.join(gone, "__row", "left").select(
        *[F.when(F.col("__gone").isNull(), F.col("text")).otherwise(left).alias("text") if c == "text" else F.col(c) for c in names],
        F.coalesce(F.size("__gone"), F.lit(0)).alias("removed"),
    )
