"""Group spelling variants: frequent words that one edited letter turns into far more frequent ones.

Comparing all words with each other would be quadratic. One edit cannot touch both
halves of a word, so near words agree in a half. One word of each pair therefore
gives its two halves, the other its pieces of the same lengths wherever a half
can stand after an edit: at the same place, or shifted by one letter. Words that
share such a piece are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubflow.llm.text import whole
from pubflow.sources.writers import written

#: A run of Latin letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Words with fewer letters or occurrences are not grouped.
LEAST_LENGTH, LEAST_COUNT = 6, 5
#: A word is a variant of a near one that occurs so many times as often.
TIMES = 5
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def small_letters(word: Column) -> Column:
    """The word with A-Z as a-z. Words of plain ASCII take Spark's faster way."""
    return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(F.translate(word, CAPITALS, CAPITALS.lower()))


def with_slips(doc_id: Column, run: Column, every: int) -> Column:
    """The run of letters, in one of ``every`` cases without one letter, chosen by a checksum of document and run."""
    checksum = F.crc32(F.concat(doc_id.cast("string"), F.lit(":"), run).cast("binary"))
    place = F.pmod(checksum, F.length(run)).cast("int")
    slipped = F.concat(F.substring(run, F.lit(1), place), F.substring(run, place + 2, F.length(run)))
    return F.when(F.pmod(checksum, F.lit(every)) == 0, slipped).otherwise(run)


def word_counts(docs: DataFrame, slip_every: int | None = None) -> DataFrame:
    """``word, n`` of the words of ``docs`` (``doc_id, text``) that are long and frequent enough to be grouped.

    With ``slip_every``, one in so many runs of letters first loses a letter, as
    ``with_slips`` says; that gives texts with few mistakes something to find.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(whole(F.col("text")), F.lit(LETTERS), F.lit(0))).alias("run"))
    word = small_letters(F.col("run"))
    runs = runs.select("doc_id", word.alias("run")) if slip_every else runs.select(word.alias("word"))
    words = runs.select(with_slips(F.col("doc_id"), F.col("run"), slip_every).alias("word")) if slip_every else runs
    counted = words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= LEAST_COUNT)


def near_pairs(words: DataFrame) -> DataFrame:
    """``a, a_n, b, b_n`` of words that differ by one inserted, deleted or replaced letter, each pair once.

    ``words`` holds ``word, n`` once per word. The shorter word of a pair gives its halves.
    """
    length = F.length("word")

    def halves(size: Column, shift: Column | int) -> Column:
        """Both halves of a word of ``size`` letters, as found in one that is longer by ``shift``."""
        cut = F.floor(size / 2).cast("int")
        return F.array(
            F.struct(size.alias("size"), F.lit(0).alias("half"), F.substring("word", F.lit(1), cut).alias("piece")),
            F.struct(size.alias("size"), F.lit(1).alias("half"), F.substring("word", cut + 1 + shift, size - cut).alias("piece")),
        )

    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(halves(length, F.lit(0))).alias("key"))
    grams = words.select(
        F.col("word").alias("b"), F.col("n").alias("b_n"),
        F.explode(F.concat(halves(length, F.lit(0)), halves(length - 1, F.lit(1)))).alias("key"),
    )
    one_edit = F.levenshtein("a", "b", 1) == 1
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    return chunks.join(grams, "key").where(once & one_edit).select("a", "a_n", "b", "b_n").distinct()


def followed(forms: DataFrame) -> DataFrame:
    """``word, root`` from rows ``word, form``: the last word that forms lead to.

    Each step leads to a word ``TIMES`` as frequent, so ways are short. Every round
    doubles how far a word sees.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        seen = roots.join(ahead, "root", "left")
        if seen.where("next is not null").isEmpty():
            return roots
        roots = written(seen.select("word", F.coalesce("next", "root").alias("root")), "spelling_roots")


def group_variants(docs: DataFrame, slip_every: int | None = None) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every frequent word of ``docs`` (``doc_id, text``).

    ``form`` is the near word with most occurrences, the first in code-point order
    of several, if it occurs at least ``TIMES`` as often as the word, else null.
    ``root`` is where forms lead in the end, the word itself if it has none.

    Null and empty texts have no words. Rows that repeat an id are texts of their
    own, and with a null id no letter slips. Other columns play no part. An empty
    table gives an empty result.
    """
    words = written(word_counts(docs.select("doc_id", "text"), slip_every), "spelling_words")
    pairs = near_pairs(words)
    sides = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                    F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = pairs.select(F.explode(sides).alias("p")).select("p.*").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    enough = -F.col("best.order") >= TIMES * F.col("n")
    chosen = written(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.near")).alias("form"),
        F.when(enough, -F.col("best.order")).alias("form_n"),
    ), "spelling_forms")
    roots = followed(chosen.where("form is not null"))
    return chosen.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
