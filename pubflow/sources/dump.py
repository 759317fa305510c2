"""Reading the XML publication dump from its lines.

The dump arrives as a table of text lines (``file_name, line_no, text``).
Each file is one XML document whose root holds one element per record;
records normally span several lines, one child per line.

Record boundaries are found without sending a whole file to one task:
lines are cut into fixed-size blocks of line numbers; a small table of
the record starts and ends in each block tells every block what is open
when it begins and what closes after it, and running values inside each
block assign every line to its record. Lines outside the wanted records are
dropped before the lines of each record are gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubflow.functions.entities import decode_references, escape_cdata, has_unknown_entity, prepare_for_parser, restore_marks

# The record kinds the paper jobs load.
PAPER_KINDS = ("article", "inproceedings")

# Child and inline element names that can begin a line inside a record; a
# line beginning with any other element name starts a top-level record.
FIELD_ELEMENTS = (
    "author", "editor", "title", "booktitle", "journal", "year", "pages", "ee", "url", "crossref",
    "volume", "number", "month", "cdrom", "cite", "publisher", "note", "isbn", "series", "school",
    "chapter", "address", "i", "sub", "sup", "tt", "b", "u", "em",
)

# Line numbers per block when assigning lines to records.
LINES_PER_BLOCK = 1 << 14

# The inside of a start tag; a quoted value may hold any character but its quote.
ATTRIBUTES = r"""(?:"[^"]*"|'[^']*'|[^>"'])*"""

# What Spark's XML parser extracts from a paper record. journal and booktitle
# are renamed to one element first so their texts keep document order.
RECORD_SCHEMA = T.StructType([
    T.StructField("_key", T.StringType()),
    T.StructField("author", T.ArrayType(T.StringType())),
    T.StructField("title", T.ArrayType(T.StringType())),
    T.StructField("venue", T.ArrayType(T.StringType())),
    T.StructField("year", T.ArrayType(T.StringType())),
    T.StructField("_corrupt", T.StringType()),
])

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "ignoreSurroundingSpaces": "false",
    "attributePrefix": "_",
}


def _kinds_pattern(kinds) -> str:
    return "(" + "|".join(kinds) + ")"


def start_kind(text: Column, kinds=PAPER_KINDS) -> Column:
    """The record kind when ``text`` begins a record of one of ``kinds``, else ''."""
    return F.regexp_extract(text, "^<" + _kinds_pattern(kinds) + "[ >/]", 1)


def scan_records(lines: DataFrame, kinds=PAPER_KINDS, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """One row per record of ``kinds``: ``file_name, start_line, end_line, kind, text, terminated``.

    A record starts on a line beginning ``<kind`` followed by a space, ``>``
    or ``/`` and ends on the first line from there holding ``</kind>``, or
    on its start line when its start tag is self-closing. ``text`` joins
    its lines with newlines. A record that another one's start precedes its
    end has ``terminated`` false and only its start line as text, and so has
    one that never ends, whose ``end_line`` is its start line.
    """
    kinds = list(kinds)
    # (start line, kind) packed into one long, start line first, so that block
    # summaries and running values stay fixed-width.
    width = len(kinds) + 1
    opened = start_kind(F.col("text"), kinds)
    code = F.array_position(F.array(*[F.lit(k) for k in kinds]), opened)
    self_closing = F.col("text").rlike("^<" + _kinds_pattern(kinds) + rf"(\s{ATTRIBUTES})?/>")
    closes = [
        F.when((F.instr("text", f"</{k}>") > 0) | ((opened == k) & self_closing), F.col("line_no")).alias(f"close{i}")
        for i, k in enumerate(kinds)
    ]
    marks = ["start"] + [f"close{i}" for i in range(len(kinds))]
    marked = lines.select(
        "file_name", F.floor(F.col("line_no") / lines_per_block).alias("block"), "line_no", "text",
        F.when(code > 0, F.col("line_no") * width + code).alias("start"), *closes,
    )

    # What each block needs to know of the lines before and after it.
    summary = marked.groupBy("file_name", "block").agg(
        *[F.max(m).alias(f"last_{m}") for m in marks], *[F.min(m).alias(f"first_{m}") for m in marks]
    )
    file = Window.partitionBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        "file_name", "block",
        *[F.max(f"last_{m}").over(file.orderBy("block")).alias(f"before_{m}") for m in marks],
        *[F.min(f"first_{m}").over(file.orderBy(F.desc("block"))).alias(f"after_{m}") for m in marks],
    )
    within = Window.partitionBy("file_name", "block").rowsBetween(Window.unboundedPreceding, -1)
    up, down = within.orderBy("line_no"), within.orderBy(F.desc("line_no"))
    earlier = {m: F.coalesce(F.max(m).over(up), F.col(f"before_{m}")) for m in marks}
    later = {m: F.coalesce(F.min(m).over(down), F.col(f"after_{m}")) for m in marks}
    placed = marked.join(carried, ["file_name", "block"]).select(
        "file_name", "line_no", "text",
        F.coalesce("start", earlier["start"]).alias("record"),
        F.floor(later["start"] / width).alias("next_start"),
        F.array(*[earlier[m] for m in marks[1:]]).alias("closed"),
        F.array(*[F.coalesce(F.col(m), later[m]) for m in marks[1:]]).alias("closing"),
    )
    kind = (F.col("record") % width).cast("int")
    owned = placed.where(F.col("record").isNotNull()).select(
        "file_name", "line_no", "text", "next_start",
        F.floor(F.col("record") / width).alias("start_line"),
        F.element_at(F.array(*[F.lit(k) for k in kinds]), kind).alias("kind"),
        F.element_at("closed", kind).alias("closed"),
        F.element_at("closing", kind).alias("end"),
    )
    # Lines after a record's end, or of a record that does not end before the next, are dropped before any are gathered.
    first = F.col("line_no") == F.col("start_line")
    still_open = F.col("closed").isNull() | (F.col("closed") < F.col("start_line"))
    terminated = F.col("end").isNotNull() & (F.col("next_start").isNull() | (F.col("end") < F.col("next_start")))
    kept = owned.withColumn("terminated", terminated).where(first | (still_open & F.col("terminated")))
    return kept.groupBy(
        "file_name", "start_line", F.coalesce("end", "start_line").alias("end_line"), "kind", "terminated"
    ).agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("lines")).select(
        "file_name", "start_line", "end_line", "kind", F.array_join("lines.text", "\n").alias("text"), "terminated"
    )


def strip_tags(x: Column) -> Column:
    """Text content of a parsed element: inline tags removed, escaped '<' '>' restored."""
    return restore_marks(F.regexp_replace(x, "<[^>]*>", ""))


def _join_texts(arr: Column) -> Column:
    return F.array_join(F.transform(arr, strip_tags), "")


def raw_key(text: Column) -> Column:
    """The ``key`` attribute of the start tag as written, in either kind of quotes; null if absent."""
    quoted = F.regexp_extract(text, rf"^<[A-Za-z]{ATTRIBUTES}?\skey\s*=\s*(\"[^\"]*\"|'[^']*')", 1)
    return F.when(quoted != "", F.substring(quoted, F.lit(2), F.length(quoted) - 2))


def start_tag_key(text: Column) -> Column:
    """The decoded ``key`` attribute of the record's start tag; null if absent or unreadable."""
    return decode_references(raw_key(text))


def parse_records(records: DataFrame) -> DataFrame:
    """Parse scanned records with Spark's XML parser.

    Adds ``well_formed``, ``bad_entity``, ``pubkey`` (key attribute or null),
    the raw field texts (``title_parts``, ``author_list``, ``venue_text``,
    ``year_text``) and ``title_prefix``, each text with references resolved.
    """
    source = escape_cdata(F.col("text"))
    renamed = F.regexp_replace(source, r"<(/?)(?:journal|booktitle)(?=[\s/>])", "<$1venue")
    parsed = records.withColumn("__x", F.from_xml(prepare_for_parser(renamed), RECORD_SCHEMA, XML_OPTIONS))
    bad_entity = has_unknown_entity(source)
    well_formed = F.col("terminated") & F.col("__x").isNotNull() & F.col("__x._corrupt").isNull()
    titles = F.coalesce(F.col("__x.title"), F.array().cast("array<string>"))
    title_prefix = F.array_join(
        F.transform(titles, lambda t: restore_marks(F.regexp_extract(t, "^([^<]*)", 1))), ""
    )
    return parsed.select(
        "file_name", "start_line", "end_line", "kind",
        well_formed.alias("well_formed"),
        bad_entity.alias("bad_entity"),
        F.when(well_formed & ~bad_entity, restore_marks(F.col("__x._key"))).otherwise(start_tag_key(F.col("text"))).alias("pubkey"),
        F.when(well_formed, F.col("__x._key").isNotNull()).otherwise(start_tag_key(F.col("text")).isNotNull()).alias("keyed"),
        F.nullif(_join_texts(titles), F.lit("")).alias("title"),
        F.nullif(title_prefix, F.lit("")).alias("title_prefix"),
        F.coalesce(F.transform(F.col("__x.author"), strip_tags), F.array().cast("array<string>")).alias("author_list"),
        F.nullif(_join_texts(F.coalesce(F.col("__x.venue"), F.array().cast("array<string>"))), F.lit("")).alias("venue"),
        F.nullif(_join_texts(F.coalesce(F.col("__x.year"), F.array().cast("array<string>"))), F.lit("")).alias("year_text"),
    )


def top_level_records(lines: DataFrame, field_elements=FIELD_ELEMENTS) -> DataFrame:
    """Start lines of every top-level record of any kind: ``file_name, line_no, kind, text``.

    A record starts on a line beginning with ``<`` and an element name that
    is not a field or inline element; the first such line of each file is
    the document root and is not a record.
    """
    name = F.regexp_extract(F.col("text"), r"^<([A-Za-z_][A-Za-z0-9._:-]*)", 1)
    cand = lines.select("file_name", "line_no", "text", name.alias("kind")).where(
        (F.col("kind") != "") & ~F.col("kind").isin(list(field_elements))
    )
    roots = cand.groupBy("file_name").agg(F.min("line_no").alias("__root"))
    return cand.join(roots, "file_name", "inner").where(F.col("line_no") != F.col("__root")).drop("__root")
