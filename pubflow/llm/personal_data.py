"""Find personal data in texts: strict patterns, and looser candidates that boosted trees select.

Email and network addresses, card and phone numbers in their usual form are
always reported. Looser generators propose more spans, which may overlap: numbers
grouped like phone numbers and addresses with the signs spelt out. Trees judge
them by format and by the words before them. They are trained on the corpus
itself, where strict matches show what personal data looks like and in which
words it stands, and matches that fail their checks show what only resembles it.
International phone numbers also stand for local ones: they are shown without their
plus sign and without their country code. A number that fails as a card but is, or
may be, a phone number is no example of a mistake.
Each kind's threshold is the lowest score that keeps mistakes rare on spans the
trees have not seen.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubflow.llm.spans import GLUE, NONE, find_all, glued
from pubflow.llm.text import bind, whole
from pubflow.sources.writers import written

#: Share of selected spans that may be wrong when a threshold is set.
MISTAKES = 0.01

#: Characters before a span that are read as its context.
CONTEXT = 24

EMAIL = rf"(?:(?<![A-Za-z0-9._%+{GLUE}-])|\G)[A-Za-z0-9._%+{GLUE}-]++@[A-Za-z0-9-]++{GLUE}[A-Za-z0-9{GLUE}-]++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = rf"[0-9][0-9{GLUE}]++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LOOSE_PHONE = r"(?<![\w+.-])\(?[0-9]{2,5}\)?[\x20./-]{1,2}[0-9]{2,5}(?:[\x20.-][0-9]{2,5}){1,3}(?![\w.-])"
SPELT_EMAIL = r"(?<!\w)\w[\w.-]{0,63}\x20?(?:\(at\)|\[at\]|\x20at\x20)\x20?\w[\w-]{0,62}\x20?(?:\(dot\)|\[dot\]|\x20dot\x20|\.)\x20?[a-z]{2,6}(?!\w)"

#: A day written in numbers, which is grouped like a phone number.
DATE = r"^(?:(?:1[0-9]|20)[0-9]{2}[^0-9]+[0-9]{2}[^0-9]+[0-9]{2}|[0-9]{2}[^0-9]+[0-9]{2}[^0-9]+(?:1[0-9]|20)[0-9]{2})$"

#: The strict kind that shows what each loose kind looks like.
TEACHERS = {"number": "phone", "contact": "email"}

CUES = r"(?i)(mail|phone|tel|call|fax|mobil|contact|kontakt|card|karte|carte|tarjeta|address|adresse|reach|write)"

FEATURES = ["length", "digits", "digit_share", "groups", "plus", "at", "cue", "colon", "different_digits"]


def digits(value: Column) -> Column:
    """The digits of a value."""
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn(number: Column) -> Column:
    """Whether the last digit of a string of digits is its check digit."""
    places = F.transform(F.split(F.reverse(number), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(places, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def proposals(text: Column) -> dict[str, tuple[Column, Callable[[Column], Column]]]:
    """Per strict kind: its matches in ``text``, and the check that each must pass."""
    grouped = glued(text, r"[\x20-]", "[0-9]")
    hosts = glued(text, r"\.", "[A-Za-z0-9-]")
    length = lambda s: F.length(digits(s["value"]))
    return {
        "email": (F.when(text.contains("@"), find_all(hosts, EMAIL, "email", 0)).otherwise(F.expr(NONE)), lambda s: F.lit(True)),
        "ip": (find_all(text, IP, "ip", 1), lambda s: F.forall(F.split(s["value"], r"\."), lambda part: part.cast("double") <= 255)),
        "card": (find_all(grouped, CARD, "card", 2), lambda s: length(s).between(14, 19) & luhn(digits(s["value"]))),
        "phone": (find_all(text, PHONE, "phone", 3), lambda s: length(s).between(10, 15)),
    }


def strict_spans(text: Column) -> Column:
    """The matches of the strict patterns that pass their checks. Most texts without digits or ``@`` cost one search."""
    passing = F.concat(*[F.filter(found, check) for found, check in proposals(text).values()])
    return F.when(text.rlike("[0-9@]"), passing).otherwise(F.expr(NONE))


def loose_spans(text: Column) -> Column:
    """What the looser generators propose; spans of different generators may overlap."""
    numbers = F.when(text.rlike("[0-9]"), find_all(text, LOOSE_PHONE, "number", 4)).otherwise(F.expr(NONE))
    spelt = F.when(text.rlike(r"\bat\b"), find_all(text, SPELT_EMAIL, "contact", 5)).otherwise(F.expr(NONE))
    return F.concat(numbers, spelt)


def features(text: Column, span: Column) -> Column:
    """Format and context of a span as doubles, in the order of ``FEATURES``."""
    value, number = span["value"], digits(span["value"])
    before = F.substring(text, F.greatest(span["start"] - CONTEXT + 1, F.lit(1)), F.least(span["start"], F.lit(CONTEXT)))
    numbers = [
        F.length(value), F.length(number), F.length(number) / F.greatest(F.length(value), F.lit(1)),
        F.regexp_count(value, F.lit("[0-9]+")), value.startswith("+"), value.rlike("@|at"), before.rlike(CUES),
        before.rlike(r"[:=]\x20*$"), F.size(F.array_distinct(F.split(number, ""))),
    ]
    return F.array(*[n.cast("double") for n in numbers])


def tree_margin(model: GBTClassificationModel, values: Column) -> Column:
    """The boosted trees as one expression over an array of features, so that spans are scored where they stand."""

    def node(at) -> Column:
        if at.getClass().getSimpleName() == "LeafNode":
            return F.lit(at.prediction())
        split = at.split()
        return F.when(F.get(values, F.lit(split.featureIndex())) <= split.threshold(), node(at.leftChild())).otherwise(node(at.rightChild()))

    parts = [node(tree._call_java("rootNode")) * weight for tree, weight in zip(model.trees, model.treeWeights)]
    return sum(parts[1:], parts[0])


@dataclass
class SpanSelector:
    """Trained trees and, per loose kind, the margin from which a span is selected; without trees none is."""

    trees: GBTClassificationModel | None = None
    thresholds: dict[str, float] = field(default_factory=dict)

    def select(self, text: Column, spans: Column) -> Column:
        if self.trees is None:
            return F.expr(NONE)
        least = lambda s: F.coalesce(*[F.when(s["kind"] == kind, F.lit(t)) for kind, t in self.thresholds.items()], F.lit(float("inf")))
        return F.filter(spans, lambda s: bind(features(text, s), lambda f: tree_margin(self.trees, f)) >= least(s))


def maybe_local(value: Column) -> Column:
    """Whether a number is grouped and as long as a local phone number, and is not a date."""
    plain = F.translate(value, GLUE, " ")
    return plain.rlike(f"^(?:{LOOSE_PHONE})$") & F.length(digits(value)).between(7, 15) & ~plain.rlike(DATE)


def examples(text: Column) -> Column:
    """What the trees learn from a text: ``f, kind, label`` of strict matches, ``label`` being 1 where they pass their checks."""

    def judged(found: Column, check: Callable[[Column], Column], shown: Callable[[Column], Column] = lambda s: s["value"]) -> Column:
        as_shown = lambda s: F.struct(s["start"].alias("start"), shown(s).alias("value"))
        return F.transform(found, lambda s: F.struct(features(text, as_shown(s)).alias("f"), s["kind"].alias("kind"), check(s).cast("double").alias("label")))

    found = proposals(text)
    cards, is_card = found["card"]
    phones, is_phone = found["phone"]
    in_phone = lambda s: F.exists(phones, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"]))
    found["card"] = F.filter(cards, lambda s: is_card(s) | ~(maybe_local(s["value"]) | in_phone(s))), is_card
    local = []
    for prefix in (r"^\+", r"^\+[0-9]{1,3}[\x20.-]*(?=[(0-9])"):
        shown = lambda s, prefix=prefix: F.regexp_replace(s["value"], prefix, "")
        local.append(judged(F.filter(phones, lambda s: shown(s).rlike(f"^(?:{LOOSE_PHONE})$")), is_phone, shown))
    return F.concat(*[judged(*pair) for pair in found.values()], *local)


def train(docs: DataFrame) -> SpanSelector:
    """Train on the strict patterns' matches in all texts; equal texts count once.

    Only features of the matches are moved and stored, never the texts.
    """
    text = F.col("text")
    able = docs.select(whole(text).alias("text")).where(text.rlike("[0-9@]")).withColumn("id", F.xxhash64("text"))
    spans = written(
        able.select("id", F.posexplode(examples(text)).alias("place", "s")).select(
            "id", "place", "s.kind", "s.label", *[F.col("s.f")[k].alias(name) for k, name in enumerate(FEATURES)]
        ).dropDuplicates(["id", "place"]),
        "judged_spans",
    )
    table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(spans)
    learned, unseen = table.where("id % 3 != 0"), table.where("id % 3 = 0")
    if learned.select("label").distinct().count() < 2:
        return SpanSelector()
    trees = GBTClassifier(labelCol="label", maxIter=10, maxDepth=3, stepSize=0.3, seed=1).fit(learned)
    # Numbers with a plus sign are strict matches and tell nothing about the loose ones.
    margins = unseen.where("plus = 0").select((F.floor(tree_margin(trees, vector_to_array("features")) * 100) / 100).alias("m"), "kind", "label")
    steps = margins.groupBy("m").agg(
        F.sum(1 - F.col("label")).alias("wrong"), *[F.sum(F.when(F.col("kind") == t, F.col("label")).otherwise(0.0)).alias(t) for t in TEACHERS.values()]
    ).orderBy(F.desc("m")).limit(10_000).collect()
    thresholds = {}
    for kind, teacher in TEACHERS.items():
        wrong = right = 0.0
        for step in steps:
            wrong, right = wrong + step["wrong"], right + step[teacher]
            if step[teacher] and wrong <= MISTAKES * (wrong + right):
                thresholds[kind] = step["m"]
    return SpanSelector(trees, thresholds)


def find_personal_data(docs: DataFrame, selector: SpanSelector) -> DataFrame:
    """Every row of ``docs`` (``text, ...``) with ``strict`` and ``selected``, arrays of spans to redact.

    A selected span that overlaps a strict one adds nothing and is left out.
    Null texts count as empty ones and hold no spans. Other columns pass through;
    those named like a result are replaced. An empty table gives an empty result.
    """
    text = whole(F.col("text"))
    apart = lambda s: ~F.exists("strict", lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"]))
    return docs.withColumn("strict", strict_spans(text)).withColumn(
        "selected", selector.select(text, F.filter(loose_spans(text), apart))
    )
