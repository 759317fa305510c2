"""Research topics told from titles and authors: rising words, and areas for papers and venues outside the taxonomy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubflow.functions.areas import UNKNOWN, Taxonomy, with_area
from pubflow.functions.titles import title_words
from pubflow.operators.ranking import top_k_per_group
from pubflow.plans.areas import assign_area
from pubflow.plans.papers import explode_authors, papers


def rising_title_words(articles: DataFrame, inproceedings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` title words of each decade whose share of papers grew most since the decade before.

    ``gain`` is the difference of the two shares. Within a decade all gains have
    the same denominator, so whole numerators rank them exactly.
    """
    dated = papers(articles, inproceedings).where(F.col("decade").isNotNull() & F.col("title").isNotNull())
    totals = dated.groupBy("decade").agg(F.count(F.lit(1)).cast("decimal(19,0)").alias("total"))
    used = dated.select("decade", F.explode(title_words(F.col("title"))).alias("word")).groupBy("decade", "word").agg(
        F.count(F.lit(1)).alias("papers")
    )
    before = used.select((F.col("decade") + 10).alias("decade"), "word", F.col("papers").alias("papers_before"))
    total_before = totals.select((F.col("decade") + 10).alias("decade"), F.col("total").alias("total_before"))
    grown = (
        used.join(before, ["decade", "word"], "left").join(totals.join(total_before, "decade"), "decade")
        .withColumn("gained", F.expr("papers * total_before - coalesce(papers_before, 0) * total")).where("gained > 0")
    )
    ranked = top_k_per_group(grown, ["decade"], [F.desc("gained"), F.asc("word")], k)
    gain = F.col("gained").cast("double") / (F.col("total").cast("double") * F.col("total_before").cast("double"))
    return ranked.select("decade", "word", "papers", gain.alias("gain"), F.col("rank").cast("int").alias("rank"))


def suggest_venue_areas(inproceedings: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """For every conference outside the taxonomy, the area in which most of its authors publish.

    An author supports each area in which they have a paper at a taxonomy venue,
    once. ``area`` is null where no author has one.
    """
    known = taxonomy.frame.select(F.col("venue").alias("booktitle"))
    tagged = with_area(inproceedings.select("booktitle", "authors"), taxonomy)
    works_in = explode_authors(tagged.where(F.col("area") != UNKNOWN), ["area"]).distinct()
    outside = inproceedings.where(F.col("booktitle").isNotNull()).join(known, "booktitle", "left_anti")
    members = explode_authors(outside, ["booktitle"]).distinct()
    sizes = members.groupBy("booktitle").agg(F.count(F.lit(1)).alias("authors"))
    votes = members.join(works_in, "author").groupBy("booktitle", "area").agg(F.count(F.lit(1)).alias("supporters"))
    best = votes.groupBy("booktitle").agg(F.min(F.struct((-F.col("supporters")).alias("order"), "area")).alias("best"))
    found = outside.select("booktitle").distinct().join(sizes, "booktitle", "left").join(best, "booktitle", "left")
    return found.select(
        F.col("booktitle").alias("venue"), F.coalesce("authors", F.lit(0)).alias("authors"), F.col("best.area").alias("area"),
        F.coalesce(-F.col("best.order"), F.lit(0)).alias("supporters"),
    )


def predict_area(inproceedings: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """``_id, area, probability`` of titled papers outside the taxonomy, by naive Bayes on title words.

    The classifier is a table of how many papers of each area use each word. Only
    words that an area does use add to its score; the others are part of what
    every word costs there. So a paper meets as many rows as its words have areas.
    """
    titled = assign_area(inproceedings, taxonomy).where(F.col("title").isNotNull()).select("_id", "area", title_words(F.col("title")).alias("words"))
    training, asked = titled.where(F.col("area") != UNKNOWN), titled.where(F.col("area") == UNKNOWN)

    counts = training.select("area", F.explode("words").alias("word")).groupBy("word", "area").agg(F.count(F.lit(1)).alias("papers"))
    vocabulary = counts.groupBy("word").agg(F.collect_list(F.struct("area", F.log1p("papers").alias("gain"))).alias("gains"))
    size = counts.groupBy("area").agg(F.sum("papers").alias("used"))
    areas = training.groupBy("area").agg(F.count(F.lit(1)).alias("papers")).join(size, "area", "left")
    # One row, whose array has an entry for each area of the taxonomy.
    totals = areas.agg(
        F.sum("papers").alias("all"), F.count(F.lit(1)).alias("k"),
        F.sort_array(F.collect_list(F.struct("area", "papers", F.coalesce("used", F.lit(0)).alias("used")))).alias("areas"),
    ).join(vocabulary.agg(F.count(F.lit(1)).alias("v"))).where("k > 0")
    priors = totals.select(F.expr(
        "transform(areas, a -> struct(a.area as area, ln((a.papers + 1) / (all + k)) as prior, ln(greatest(a.used + v, 1)) as cost))"
    ).alias("priors"))

    known = asked.select("_id", F.explode("words").alias("word")).join(vocabulary, "word")
    gains = known.select("_id", "word", F.explode("gains").alias("g")).groupBy("_id", "g.area").agg(F.sum("g.gain").alias("gain"))
    met = known.groupBy("_id").agg(F.count(F.lit(1)).alias("known"))
    per_paper = gains.groupBy("_id").agg(F.map_from_entries(F.collect_list(F.struct("area", "gain"))).alias("gains"))
    scored = asked.select("_id").join(met, "_id", "left").join(per_paper, "_id", "left").join(F.broadcast(priors)).select("_id", F.expr(
        """transform(priors, p -> struct(
               p.prior - coalesce(known, 0) * p.cost + coalesce(element_at(gains, p.area), 0) as score, p.area as area))"""
    ).alias("scores"))
    best = F.expr("aggregate(scores, scores[0], (best, s) -> if(s.score > best.score, s, best))")
    total = F.expr("aggregate(scores, 0D, (total, s) -> total + exp(s.score - best.score))")
    return scored.withColumn("best", best).select("_id", F.col("best.area").alias("area"), (1 / total).alias("probability"))
