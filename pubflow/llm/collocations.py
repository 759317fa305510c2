"""Phrases whose words occur together far more often than chance would have it.

A phrase is only frequent if both of its shorter parts are, so phrases grow by one
word a pass: two frequent phrases that overlap in all but one word are a pair of
neighbours, and pairs are all that is ever counted.

Most pairs are made of few very frequent phrases. These are numbered by frequency,
and their pairs are cells of a square of counters, cut into tiles. A tile that a
task meets often is counted by direct address; other pairs are sorted. Which
phrases are frequent is told by a bit table of fixed size, so what tasks are sent
does not grow with the data. It lets a few rare phrases through, which the exact
counts remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pubflow.llm.shingles import BASE, powers, spread
from pubflow.llm.spelling import small_letters
from pubflow.llm.text import whole
from pubflow.sources.writers import written

#: Words are what spaces, tabs and ends of pieces separate. No phrase crosses the end of a piece.
GAPS, ENDS = b" \t", b".,;:!?\n\x0b\x0c\r"
SEPARATORS = r"[\x20\x09.,;:!?\x0A-\x0D]+"
#: The language of texts that name none.
UNKNOWN_LANGUAGE = "und"

#: Longest phrase in words, and the least occurrences of a phrase.
LONGEST, LEAST_COUNT = 5, 100
#: Phrases with a place in the square of counters, and the side of a tile.
RANKED, TILE = 2048, 512
#: A tile is counted by direct address if a block of text brings one pair for so many of its cells.
CELLS_PER_PAIR = 32
#: Pairs that a task sorts at once.
SORTED_PAIRS = 1 << 21
#: Text that a task takes apart at once.
PORTION_BYTES = 1 << 20
#: Bits of the table of frequent phrases, as a power of two: 16 MB.
TABLE_BITS = 27
BITS_PER_ROW = 1 << 15

PAIRS = pa.schema([("left", pa.int64()), ("right", pa.int64()), ("a", pa.int64())])


def word_keys(texts: list[bytes], languages: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit key of every word, A-Z read as a-z, and the number of the piece that it stands in."""
    kinds = np.zeros(256, np.uint8)
    kinds[list(GAPS)], kinds[list(ENDS)] = 1, 2
    lowered = np.arange(256, dtype=np.uint64)
    lowered[65:91] += np.uint64(32)
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    kind = kinds[data]
    change = np.flatnonzero(np.diff((kind == 0).view(np.int8))) + 1
    starts, stops = change[::2], change[1::2]
    sums = np.cumsum((lowered[data] + np.uint64(1)) * powers("up", BASE, len(data)))
    hashes = (sums[stops - 1] - sums[starts - 1]) * powers("down", pow(BASE, -1, 1 << 64), len(data))[starts]
    begins = np.cumsum([1, *(len(t) + 1 for t in texts[:-1])]) if texts else np.zeros(0, np.int64)
    seeds = {name: np.uint64(int.from_bytes(name, "little") % ((1 << 61) - 1)) for name in set(languages)}
    seed = np.array([seeds[name] for name in languages], np.uint64)
    return spread(hashes + spread(seed)[np.searchsorted(begins, starts, "right") - 1]), np.cumsum(kind == 2)[starts]


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The key of the phrase that two overlapping phrases make up."""
    return spread(left * np.uint64(BASE) + right)


@dataclass
class Frequent:
    """What tasks know of the frequent phrases of one length: a bit for each key, and the keys of the most frequent."""

    bits: np.ndarray
    ranked: np.ndarray

    def holds(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> np.uint64(64 - TABLE_BITS)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def known(phrases: DataFrame) -> Frequent:
    """The bit table and the ``RANKED`` most frequent of ``phrases`` (``key, a``). Neither grows with them."""
    place = F.shiftrightunsigned("key", 64 - TABLE_BITS)
    rows = phrases.select((place / BITS_PER_ROW).cast("int").alias("row"), (place % BITS_PER_ROW).alias("bit")).groupBy("row").agg(
        F.bitmap_construct_agg("bit").alias("bits")
    )
    bits = np.zeros((1 << TABLE_BITS) // 8, np.uint8)
    for r in rows.collect():
        at = r["row"] * BITS_PER_ROW // 8
        bits[at : at + BITS_PER_ROW // 8] = np.frombuffer(r["bits"], np.uint8)
    top = phrases.orderBy(F.desc("a"), "key").limit(RANKED).collect()
    return Frequent(bits, np.array([r["key"] for r in top], np.int64).view(np.uint64))


class PairCounter:
    """Counts pairs of phrases within one task."""

    def __init__(self, ranked: np.ndarray) -> None:
        self.ranked = ranked
        self.order = np.argsort(ranked)
        self.sorted = ranked[self.order]
        self.tiles: dict[int, np.ndarray] = {}
        self.rest: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key among the ranked ones, or -1."""
        if not len(self.ranked):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.sorted, keys), len(self.sorted) - 1)
        return np.where(self.sorted[at] == keys, self.order[at], -1)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        a, b = self.ranks(left), self.ranks(right)
        side = RANKED // TILE
        tile = np.where((a >= 0) & (b >= 0), a // TILE * side + b // TILE, side * side)
        dense = np.bincount(tile, minlength=side * side + 1) * CELLS_PER_PAIR >= TILE * TILE
        dense[-1] = False
        for t in np.flatnonzero(dense).tolist():
            own = tile == t
            cells = np.bincount(a[own] % TILE * TILE + b[own] % TILE, minlength=TILE * TILE)
            self.tiles[t] = self.tiles.get(t, 0) + cells
        others = ~dense[tile]
        self.rest.append((left[others], right[others]))
        self.waiting += int(others.sum())

    def sorted_pairs(self) -> pa.RecordBatch:
        """The pairs outside dense tiles that came since the last call, each once."""
        left, right = (np.concatenate([pair[k] for pair in self.rest] or [np.zeros(0, np.uint64)]) for k in (0, 1))
        self.rest, self.waiting = [], 0
        _, first, counts = np.unique(joined(left, right), return_index=True, return_counts=True)
        return _batch(left[first], right[first], counts)

    def tile_pairs(self) -> Iterator[pa.RecordBatch]:
        for t, cells in self.tiles.items():
            met = np.flatnonzero(cells)
            row, column = divmod(t, RANKED // TILE)
            yield _batch(self.ranked[row * TILE + met // TILE], self.ranked[column * TILE + met % TILE], cells[met])


def _batch(left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(counts, pa.int64())], schema=PAIRS)


def blocks(batch: pa.RecordBatch) -> Iterator[tuple[list[bytes], list[bytes]]]:
    """The texts and languages of a batch in portions of about ``PORTION_BYTES``; a longer text comes alone."""
    texts, languages, size = [], [], 0
    for text, lang in zip(batch["text"].cast(pa.large_binary()), batch["lang"].cast(pa.binary())):
        text = text.as_py()
        if texts and size + len(text) > PORTION_BYTES:
            yield texts, languages
            texts, languages, size = [], [], 0
        texts.append(text)
        languages.append(lang.as_py())
        size += len(text) + 1
    if texts:
        yield texts, languages


def count_pairs(docs: DataFrame, length: int, phrases: DataFrame) -> DataFrame:
    """``left, right, a``: how often two phrases of ``length`` words follow each other one word apart, if both are frequent."""
    table = docs.sparkSession.sparkContext.broadcast(known(phrases))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = table.value
        counter = PairCounter(frequent.ranked)
        for batch in batches:
            for texts, languages in blocks(batch):
                keys, piece = word_keys(texts, languages)
                for _ in range(length - 1):
                    keys = joined(keys[:-1], keys[1:])
                held = frequent.holds(keys)
                last = max(len(piece) - length, 0)
                met = np.flatnonzero(held[:-1] & held[1:] & (piece[:last] == piece[length:]))
                counter.add(keys[met], keys[met + 1])
                if counter.waiting >= SORTED_PAIRS:
                    yield counter.sorted_pairs()
        yield counter.sorted_pairs()
        yield from counter.tile_pairs()

    counted = docs.mapInArrow(count, "left long, right long, a long").groupBy("left", "right").agg(F.sum("a").alias("a"))
    return counted.where(F.col("a") >= LEAST_COUNT)


def with_keys(words: DataFrame) -> DataFrame:
    """``words`` (``lang, phrase, a``) with the ``key`` that ``word_keys`` gives each of them."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, _ = word_keys([w.encode() for w in batch["phrase"].to_pylist()], [x.encode() for x in batch["lang"].to_pylist()])
            yield batch.append_column("key", pa.array(keys.view(np.int64)))

    return words.select("lang", "phrase", "a").mapInArrow(keyed, "lang string, phrase string, a long, key long")


def longer(pairs: DataFrame, phrases: DataFrame) -> DataFrame:
    """The phrases, one word longer, that ``pairs`` of ``phrases`` make up; ``left`` and ``right`` are the keys of their parts."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch[name].to_numpy().view(np.uint64) for name in ("left", "right"))
            yield batch.append_column("key", pa.array(joined(left, right).view(np.int64)))

    first = phrases.select(F.col("key").alias("left"), "lang", F.col("phrase").alias("first"))
    second = phrases.select(F.col("key").alias("right"), F.substring_index("phrase", " ", -1).alias("word"))
    return pairs.mapInArrow(keyed, "left long, right long, a long, key long").join(first, "left").join(second, "right").select(
        "lang", F.concat_ws(" ", "first", "word").alias("phrase"), "a", "key", "left", "right"
    )


def word_totals(docs: DataFrame) -> DataFrame:
    """``lang, phrase, a`` of every word, once per language."""
    words = docs.select("lang", F.explode(F.split("text", SEPARATORS)).alias("phrase")).where("phrase != ''")
    # Small letters are made once per different word, not once per occurrence.
    as_written = words.groupBy("lang", "phrase").agg(F.count(F.lit(1)).alias("a"))
    return as_written.groupBy("lang", small_letters(F.col("phrase")).alias("phrase")).agg(F.sum("a").alias("a"))


def lowest_scores(candidates: DataFrame, frequent: DataFrame, sizes: DataFrame) -> DataFrame:
    """``candidates`` with ``l, r, n, score`` of the cut into two parts that scores lowest, the first of several.

    ``frequent`` holds ``lang, phrase, a`` of all parts, ``sizes`` the words ``n`` per
    language. Products of counts can pass 64 bits, so they are decimals.
    """
    words = F.split("phrase", " ")
    cuts = candidates.select("lang", "phrase", "a", words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words")).alias("rest"))
    count_of = lambda name, count: frequent.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    known_parts = cuts.join(count_of("first", "l"), ["lang", "first"]).join(count_of("rest", "r"), ["lang", "rest"]).join(sizes, "lang")
    wide = lambda c: f"cast({c} as decimal(19,0))"
    score = F.expr(f"({wide('1000 * a')} * {wide('n')}) div ({wide('l')} * {wide('r')})")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r", "n")).alias("lowest")
    return known_parts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.n", "lowest.score")


def find_phrases(docs: DataFrame, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` holds ``text`` and ``lang``; texts without a language count as
    ``UNKNOWN_LANGUAGE``. A phrase of two to ``LONGEST`` words occurs ``a`` times, at
    least ``LEAST_COUNT``. ``score`` is a thousand times the ratio of that to what the
    counts ``l`` and ``r`` of its parts let expect among ``n`` words, for the cut that
    makes it lowest. A phrase that always stands in one longer phrase is left out.
    Ties go to the more frequent phrase, then to the first in binary order.

    Null and empty texts have no words, repeated rows count each, other columns play
    no part, and an empty table gives an empty result.
    """
    texts = docs.select(whole(F.col("text")).alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    words = written(word_totals(texts), "words")
    sizes = words.groupBy("lang").agg(F.sum("a").alias("n"))
    levels = [written(with_keys(words.where(F.col("a") >= LEAST_COUNT)), "phrases_1")]
    for length in range(1, LONGEST):
        levels.append(written(longer(count_pairs(texts, length, levels[-1]), levels[-1]), f"phrases_{length + 1}"))

    candidates = []
    for phrases, extended in zip(levels[1:], [*levels[2:], None]):
        own = phrases.select("lang", "phrase", "a", "key")
        if extended is not None:
            # What always stands in a longer phrase also does in one that is longer by a word.
            inside = extended.select(F.explode(F.array("left", "right")).alias("key"), F.col("a").alias("longer_a"))
            always = inside.groupBy("key").agg(F.max("longer_a").alias("longer_a"))
            own = own.join(always, "key", "left").where("longer_a is null or longer_a < a")
        candidates.append(own.select("lang", "phrase", "a"))
    frequent = reduce(DataFrame.unionByName, [level.select("lang", "phrase", "a") for level in levels])
    scored = lowest_scores(reduce(DataFrame.unionByName, candidates), frequent, sizes)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
