"""Judge a document by its text and by where it comes from.

A logistic classifier gives each text's evidence. The evidence is averaged per
site and per section of a site, and both averages are shrunk: a site towards
the whole corpus, a section towards its site, the more so the fewer documents
they have. How strongly is estimated from how much sites and sections really
differ. By Bayes' rule the section's average then replaces the corpus-wide
prior in the document's odds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubflow.llm.learning import labelled_sample
from pubflow.llm.text import WORD, bind, chars_in, matches, whole
from pubflow.sources.writers import written

#: Labelled texts that the classifier is fitted on, at most.
SAMPLE_ROWS = 20_000

#: Documents below this probability of being good are rejected. Only clear cases go.
THRESHOLD = 0.2

FEATURES = ["symbols", "symbol_words", "capitals", "emphasis", "stutter", "word_length", "size"]


def features(text: Column) -> Column:
    """A text's features as an array of doubles in the order of ``FEATURES``, each between 0 and 1."""
    text = whole(text)
    size = F.greatest(matches(text, WORD), F.lit(1))
    length = F.greatest(F.length(text), F.lit(1))
    at_most_one = lambda x: F.least(x.cast("double"), F.lit(1.0))
    # A word that the next one repeats. Nothing in the pattern repeats as a group, so long runs need no stack.
    stutters = r"(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D]++)(?=[\x20\x09-\x0D]++\1(?![^\x20\x09-\x0D]))"
    return F.array(
        at_most_one(10 * chars_in(text, r"[#$%&*<>|{}\\^~=_]") / length),
        at_most_one(2 * matches(text, r"[#$%&*<>|{}\\^~=_]+") / size),
        at_most_one(2 * chars_in(text, r"\p{Lu}") / length),
        at_most_one(4 * matches(text, r"[!?]{2,}") / size),
        at_most_one(2 * (F.length(text) - F.length(F.regexp_replace(text, stutters, ""))) / length),
        at_most_one(length / size / 20),
        at_most_one(F.log1p(size.cast("double")) / 10),
    )


@dataclass
class TextClassifier:
    """Logistic weights over ``features``; ``base_rate`` is the share of good texts it was trained on."""

    weights: list[float]
    intercept: float
    base_rate: float

    def evidence(self, text: Column) -> Column:
        """The probability that the text is good, by the text alone."""
        terms = F.zip_with(features(text), F.array(*map(F.lit, self.weights)), lambda x, w: x * w)
        return 1 / (1 + F.exp(-F.aggregate(terms, F.lit(self.intercept), lambda total, x: total + x)))


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> TextClassifier:
    """Fit the classifier on at most ``rows`` texts labelled in ``labels`` (``doc_id, quality``).

    Without labels of both kinds every text counts as good.
    """
    sample = labelled_sample(docs, labels, "quality", rows)
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(counts) < 2:
        return TextClassifier([0.0] * len(FEATURES), 10.0, 0.5)
    spread = sample.select("label", features(F.col("text")).alias("f")).select(
        "label", *[F.col("f")[k].alias(name) for k, name in enumerate(FEATURES)]
    )
    table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(spread)
    model = LogisticRegression(labelCol="label", regParam=1e-3, maxIter=50).fit(table)
    return TextClassifier([float(w) for w in model.coefficients], float(model.intercept), counts[1.0] / sum(counts.values()))


def _strength(mean: Column, groups: Column, between: Column) -> Column:
    """How many documents' worth of weight the wider average has, from the variance between groups."""
    told = F.greatest(mean * (1 - mean) / F.greatest(between, F.lit(1e-6)) - 1, F.lit(1.0))
    return F.when(groups > 1, F.least(told, F.lit(1e4))).otherwise(F.lit(1e4))


def site_levels(scored: DataFrame) -> DataFrame:
    """Sums per ``site, section`` (null is a value of its own) with the shrinking weights of both levels.

    ``scored`` holds ``site, section, evidence``. Documents are summed before any
    shuffle, so the site that holds most of them costs no more than others.
    """
    sections = scored.groupBy("site", "section").agg(F.count(F.lit(1)).alias("n"), F.sum("evidence").alias("good"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("good").alias("site_good"))

    def spread(table: DataFrame, n: str, good: str, name: str) -> DataFrame:
        mean = table.agg((F.sum(good) / F.sum(n)).alias("m"))
        off = F.pow(F.col(good) / F.col(n) - F.col("m"), 2) * F.col(n)
        both = table.join(F.broadcast(mean)).agg(
            F.first("m").alias(f"{name}_mean"), F.count(F.lit(1)).alias("g"), (F.sum(off) / F.sum(n)).alias("v")
        )
        return both.select(f"{name}_mean", _strength(F.col(f"{name}_mean"), F.col("g"), F.col("v")).alias(f"{name}_weight"))

    # Both summaries have exactly one row.
    return (
        sections.join(sites.withColumnRenamed("site", "__site"), F.col("site").eqNullSafe(F.col("__site"))).drop("__site")
        .join(F.broadcast(spread(sites, "site_n", "site_good", "site")))
        .join(F.broadcast(spread(sections, "n", "good", "section")))
    )


def posterior(evidence: Column, base_rate: float) -> Column:
    """The probability that a document is good, given its text and the other documents of its section and site.

    The document's own evidence is taken out of the averages first, so that it does not count twice.
    """
    limited = lambda p: F.least(F.greatest(p, F.lit(1e-4)), F.lit(1 - 1e-4))
    site = (F.col("site_good") - evidence + F.col("site_weight") * F.col("site_mean")) / (
        F.col("site_n") - 1 + F.col("site_weight")
    )
    section = (F.col("good") - evidence + F.col("section_weight") * site) / (F.col("n") - 1 + F.col("section_weight"))
    odds = lambda p: limited(p) / (1 - limited(p))
    return bind(odds(evidence) * odds(section) / odds(F.lit(base_rate)), lambda o: o / (1 + o))


def judge(docs: DataFrame, classifier: TextClassifier, site: str = "source", section: str = "lang") -> DataFrame:
    """Every row of ``docs`` with ``evidence``, ``quality`` (the posterior) and ``accepted``.

    Null texts count as empty ones. Null sites and sections form groups of their
    own. Input columns named like a result are replaced by it.
    """
    results = ["evidence", "quality", "accepted"]
    kept = [c for c in docs.columns if c not in results]
    rows = docs.select(
        F.struct(*kept).alias("__row"), F.col(site).alias("__site"), F.col(section).alias("__section"),
        classifier.evidence(F.col("text")).alias("evidence"),
    )
    levels = written(site_levels(rows.select(F.col("__site").alias("site"), F.col("__section").alias("section"), "evidence")), "site_levels")
    same = F.col("__site").eqNullSafe(F.col("site")) & F.col("__section").eqNullSafe(F.col("section"))
    quality = posterior(F.col("evidence"), classifier.base_rate)
    return rows.join(levels, same).withColumn("quality", quality).select(
        "__row.*", "evidence", "quality", (F.col("quality") >= THRESHOLD).alias("accepted")
    )
