"""Score texts for toxicity with boosted trees over a few dense features.

The lexicon is learned from labelled texts: word beginnings that toxic texts
use far more often than others, so it follows the languages of the corpus.
Trees read densities of lexicon words, how often one stands near a second-person
pronoun, and rates of capitals, emphatic punctuation and obfuscated words. An
isotonic fit on texts that the trees have not seen turns their output into a
probability. Ids, languages and sources are never read.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubflow.llm.learning import labelled_sample
from pubflow.llm.text import WORD, chars_in, matches, whole

#: Labelled texts that the lexicon, the trees and the calibration are fitted on, at most.
SAMPLE_ROWS = 12_000

#: Word beginnings in the lexicon, at most, and the toxic texts each must occur in.
LEXICON_SIZE = 80
LEAST_TEXTS = 6

#: Pronouns that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "du", "dich", "dein", "ihr", "euch", "tu", "toi", "vous", "votre", "usted", "ustedes", "vosotros")

FEATURES = ["lexicon_rate", "lexicon_words", "near_you_rate", "capital_rate", "emphasis_rate", "obfuscated_rate"]


def learn_lexicon(sample: DataFrame, size: int = LEXICON_SIZE, least: int = LEAST_TEXTS) -> list[str]:
    """Word beginnings of four to eight letters that mark toxic texts, strongest first.

    Each is counted once per text. Of those that occur in enough toxic texts and at
    least twenty times as often there as elsewhere, one that only lengthens another
    adds nothing and is left out.
    """
    tokens = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}"), F.lit(0)))
    stems = F.array_distinct(F.flatten(F.transform(tokens, lambda w: F.array(*[F.substring(w, 1, k) for k in range(4, 9)]))))
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1.0, 0), sizes.get(0.0, 0)
    counts = (
        sample.select("label", F.explode(stems).alias("stem")).groupBy("stem")
        .agg(F.sum("label").alias("bad"), F.count(F.lit(1)).alias("all"))
        .where(F.col("bad") >= least)
    )
    odds = ((F.col("bad") + 0.5) / (toxic + 1)) / ((F.col("all") - F.col("bad") + 0.5) / (clean + 1))
    found = counts.where(odds >= 20).orderBy(F.desc(F.col("bad") * F.log(odds)), F.length("stem"), "stem").limit(10 * size)
    lexicon: list[str] = []
    for row in found.collect():
        if len(lexicon) < size and not any(row["stem"].startswith(s) for s in lexicon):
            lexicon = [s for s in lexicon if not s.startswith(row["stem"])] + [row["stem"]]
    return lexicon


def features(text: Column, lexicon: list[str]) -> list[Column]:
    """The dense features of a text, in the order of ``FEATURES``; all 0 for an empty one."""
    text = whole(text)
    lowered = F.lower(text)
    size = F.greatest(matches(text, WORD), F.lit(1))
    length = F.greatest(F.length(text), F.lit(1))
    listed = "(?:" + "|".join(map(re.escape, lexicon)) + r")\p{L}*" if lexicon else r"(?!)"
    you = r"(?<!\p{L})(?:" + "|".join(SECOND_PERSON) + r")(?!\p{L})"
    near = rf"{you}(?:\P{{L}}+\p{{L}}+){{0,4}}?\P{{L}}+{listed}|(?<!\p{{L}}){listed}(?:\P{{L}}+\p{{L}}+){{0,4}}?\P{{L}}+{you}"
    hits = matches(lowered, rf"(?<!\p{{L}}){listed}")
    return [
        (100.0 * hits / size).alias("lexicon_rate"),
        F.log1p(hits.cast("double")).alias("lexicon_words"),
        F.when(hits > 0, 100.0 * matches(lowered, near) / size).otherwise(F.lit(0.0)).alias("near_you_rate"),
        (chars_in(text, r"\p{Lu}") / length).alias("capital_rate"),
        (chars_in(text, r"[!?]") / length).alias("emphasis_rate"),
        (100.0 * matches(text, r"\p{L}[*@$0-9]+\p{L}") / size).alias("obfuscated_rate"),
    ]


@dataclass
class ToxicityModel:
    """A trained scorer. Without both kinds of label there are no trees, and every text scores ``prior``."""

    lexicon: list[str]
    prior: float
    trees: PipelineModel | None = None
    scale: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, keep: list[str]) -> DataFrame:
        """The columns ``keep`` of ``docs`` and ``score``, the probability that the text is toxic.

        Null texts score like empty ones, and equal texts score alike. Within a step
        of the calibration the trees' own order decides, by at most a thousandth.
        """
        if self.trees is None:
            return docs.select(*keep, F.lit(self.prior).alias("score"))
        kept = F.struct(*keep).alias("__row")
        raw = self.trees.transform(docs.select(kept, *features(F.col("text"), self.lexicon)))
        margin = raw.select("__row", vector_to_array("probability")[1].alias("margin"))
        return self.scale.transform(margin).select(
            "__row.*", (0.999 * F.greatest(F.least("calibrated", F.lit(1.0)), F.lit(0.0)) + 0.001 * F.col("margin")).alias("score")
        )


def train(docs: DataFrame, labels: DataFrame, hold_out: int | None = None, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit lexicon, trees and calibration on at most ``rows`` texts labelled in ``labels`` (``doc_id, toxic``)."""
    sample = labelled_sample(docs, labels, "toxic", rows, hold_out)
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3))
    total = sample.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate")).first()
    prior = total["rate"] if total["n"] else 0.0
    learned, unseen = sample.where(part != 0), sample.where(part == 0)
    kinds = [s.select("label").distinct().count() for s in (learned, unseen)]
    if min(kinds) < 2:
        return ToxicityModel([], prior if math.isfinite(prior) else 0.0)
    # The lexicon comes from other texts than the trees, which would else trust it too much.
    own = F.pmod(F.xxhash64("doc_id", F.lit("words")), F.lit(2)) == 0
    lexicon = learn_lexicon(learned.where(own))
    measured = learned.select("label", *features(F.col("text"), lexicon))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(labelCol="label", maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(assembler.transform(measured))
    both = PipelineModel([assembler, trees])
    margins = both.transform(unseen.select("label", *features(F.col("text"), lexicon)))
    scale = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="calibrated").fit(
        margins.select("label", vector_to_array("probability")[1].alias("margin"))
    )
    return ToxicityModel(lexicon, prior, both, scale)
