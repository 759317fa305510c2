"""Spans of text found by patterns, as arrays of structs, and their short written form.

A span is ``start, place, kind, end, value``: code points, end exclusive; ``place``
orders kinds that start together. All of it is built from Spark's own functions
and covers the text as a whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pubflow.llm.text import bind

NONE = "cast(array() as array<struct<start:int,place:int,kind:string,end:int,value:string>>)"

#: Matches whose positions are added up in one list.
PORTION = 128
#: Stands for a separator inside a number or host name while a pattern is matched.
GLUE = "\ue000"


def glued(text: Column, separator: str, side: str) -> Column:
    """``text`` with each separator between two characters of class ``side`` replaced by ``GLUE``.

    Runs such as grouped digits then match as one simple character class, which
    costs no stack however long they are. Positions stay the same.
    """
    return F.regexp_replace(F.translate(text, GLUE, "_"), f"(?<={side}){separator}(?={side})", GLUE)


def find_all(text: Column, pattern: str, kind: str, place: int, group: int = 0) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` as spans in order; ``value`` is the match's ``group``.

    Splitting the text at the same pattern gives the stretches between matches.
    Their lengths and those of the matches add up to the positions.
    """

    def placed(found: Column) -> Column:
        values = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        gaps = F.slice(F.split(text, pattern), F.lit(1), F.size(found))
        parts = F.arrays_zip(gaps.alias("gap"), found.alias("match"), values.alias("value"))

        def step(state: Column, part: Column) -> Column:
            start = state["at"] + F.length(part["gap"])
            end = start + F.length(part["match"])
            span = F.struct(
                start.alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), end.alias("end"),
                part["value"].alias("value"),
            )
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        def all_spans(parts: Column) -> Column:
            def portion(state: Column, k: Column) -> Column:
                # Adding to a list copies it, so spans gather in short lists first.
                begin = F.struct(state["at"].alias("at"), F.expr(NONE).alias("spans"))
                own = F.aggregate(F.slice(parts, k * PORTION + 1, F.lit(PORTION)), begin, step)
                return bind(own, lambda done: F.struct(done["at"].alias("at"), F.concat(state["lists"], F.array(done["spans"])).alias("lists")))

            begin = F.struct(F.lit(0).alias("at"), F.array(F.expr(NONE)).alias("lists"))
            last = F.floor((F.size(parts) - 1) / PORTION).cast("int")
            return F.aggregate(F.sequence(F.lit(0), last), begin, portion, lambda state: F.flatten(state["lists"]))

        return F.when(F.size(found) == 0, F.expr(NONE)).otherwise(bind(parts, all_spans))

    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def near(spans: Column, others: Column, reach: int, also: Callable[[Column], Column] | None = None) -> Column:
    """Those of ``spans`` that have one of ``others`` within ``reach`` characters before or after them."""
    close = lambda s: F.exists(others, lambda o: (o["start"] <= s["end"] + reach) & (o["end"] >= s["start"] - reach))
    return F.filter(spans, close if also is None else lambda s: also(s) & close(s))


def written_form(spans: Column) -> Column:
    """``kind:start:end`` of every span, in order of start and then place, joined by commas; empty for none."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def how_many(spans: Column, kind: str) -> Column:
    """The number of spans of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
