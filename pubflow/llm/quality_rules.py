"""Judge documents by rules whose outcomes are kept as bits.

Every rule is measured and evaluated once. The ledger keeps the measurements
and one failure bit per rule, so that a policy, which is a set of rules, can be
applied, changed or compared later without reading the texts again.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubflow.llm.text import GAP, bind, chars_in, whole, words

#: Words in a window; a window found twice in a text marks its words as repeated.
WINDOW = 5

#: Each rule fails where its condition on the measurements holds. A rule's place is its bit: append, never reorder.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbol_heavy": "2 * n_symbols > n_words",
    "very_short_words": "word_chars < 2 * n_words",
    "very_long_words": "word_chars > 25 * n_words",
    "repeated_lines": "n_lines >= 10 and 2 * n_dup_lines > n_lines",
}

#: Policies by version. A document is kept if it fails none of the policy's rules.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_passages"),
    "v1": ("too_few_words", "repeated_passages", "symbol_heavy", "very_short_words", "very_long_words", "repeated_lines"),
}


def mask(rules: Iterable[str]) -> int:
    """The bits of the named rules."""
    places = list(RULES)
    return sum(1 << places.index(r) for r in set(rules))


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Words that lie in a window of ``window`` words which the text holds twice or more, the first one included.

    Most texts repeat no window; the hashes' distinct count shows that without a
    sort. Otherwise equal hashes are brought together with their places, and each
    repeated window adds the words that the one before it does not reach.
    """

    def hashes(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(w) - window)
        return F.transform(at, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))

    def covered(h: Column) -> Column:
        ordered = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def twice(s: Column) -> Column:
            same = lambda e, j: F.coalesce(F.get(s, j)["h"] == e["h"], F.lit(False))
            return F.sort_array(F.transform(F.filter(s, lambda e, j: same(e, j - 1) | same(e, j + 1)), lambda e: e["i"]))

        def reach(p: Column) -> Column:
            steps = F.transform(p, lambda x, j: F.least(F.lit(window), F.coalesce(F.get(p, j + 1) - x, F.lit(window))))
            return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

        return bind(bind(ordered, twice), reach)

    counted = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))
    return F.when(F.size(tokens) <= window, F.lit(0)).otherwise(bind(hashes(tokens), counted))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): ``doc_id``, the measurements and ``failed``, the rules' bits.

    Null texts measure like empty ones: all zero, failing ``too_few_words``. Rows
    that repeat an id are measured each. Other columns are left out, so that none
    can clash. An empty table gives an empty ledger.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measured = (
        docs.select("doc_id", whole(text).alias("text"))
        .select(
            "doc_id",
            F.length(F.regexp_replace(text, GAP, "")).cast("long").alias("word_chars"),
            chars_in(text, r"[#*$%&|<>]").cast("long").alias("n_symbols"),
            bind(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("different"))).alias("lines"),
            bind(words(text), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated"))).alias("words"),
        )
        .select(
            "doc_id",
            F.col("words.n").cast("long").alias("n_words"),
            "word_chars",
            "n_symbols",
            F.col("lines.n").cast("long").alias("n_lines"),
            (F.col("lines.n") - F.col("lines.different")).cast("long").alias("n_dup_lines"),
            F.col("words.repeated").cast("long").alias("n_repeat_words"),
        )
    )
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the rules of the policy's version."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: ``rule, failing, only_this``, the rows it fails and those that only it fails.

    ``only_this`` is what the policy would keep without the rule. Rows are counted
    by their bits first, so at most one row per combination of bits is regrouped.
    """
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit")) for r in POLICIES[policy]])
    combined = F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy])))
    each = ledger.groupBy(combined.alias("bits")).count().select("bits", "count", F.inline(rules))
    return each.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count"))), F.lit(0)).alias("failing"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count"))), F.lit(0)).alias("only_this"),
    )
