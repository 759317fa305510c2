"""Places of matches against Python's own pattern search, on made-up text."""

import random
import re
import time

from pyspark.sql import functions as F

from pubflow.llm.spans import find_all


def test_places_equal_those_of_a_plain_search(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choice("ab1 é𝄞") for _ in range(rng.choice((0, 3, 40, 3000)))) for _ in range(200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "k long, text string").select("k", find_all(F.col("text"), "a([b1]+)", "x", 1, 1).alias("spans"))
    for r in rows.collect():
        assert [(s["start"], s["end"], s["value"]) for s in r["spans"]] == [(*m.span(), m[1]) for m in re.finditer("a([b1]+)", texts[r["k"]])]


def test_a_text_with_very_many_matches(spark):
    text = " ".join(f"10.0.{k % 250}.1" for k in range(40_000))
    begun = time.monotonic()
    spans = spark.createDataFrame([(text,)], "text string").select(find_all(F.col("text"), r"[0-9]+(?:\.[0-9]+){3}", "ip", 0).alias("s")).first()["s"]
    assert len(spans) == 40_000 and spans[-1]["end"] == len(text)
    assert time.monotonic() - begun < 60
