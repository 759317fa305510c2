"""Ingest jobs: from dump lines to the typed publication table.

``parse_dump`` finds every article and inproceedings record, parses it
and decides whether it loads. A record is rejected, for the first reason
that applies, when it is ``malformed`` (not well-formed XML),
``bad_entity`` (uses a named entity outside XML's five and the HTML 4
Latin-1 set), ``missing_key`` (no key attribute) or ``duplicate_key``
(another record passing the first three checks, in any file, has the same
key; all such records are rejected). Self-closing records are papers
with no fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pubflow.functions.entities import decode_references
from pubflow.functions.names import distinct_names
from pubflow.functions.years import parse_year
from pubflow.sources.dump import FIELD_ELEMENTS, parse_records, raw_key, scan_records, start_kind, top_level_records
from pubflow.sources.writers import write_new_table

PUBLICATION_COLUMNS = ["pubkey", "kind", "title", "authors", "venue", "year"]
REJECT_COLUMNS = ["file_name", "start_line", "kind", "pubkey", "reason"]


def xml_record_scan(lines: DataFrame) -> DataFrame:
    """Article and inproceedings records found in the dump: where they start and end, and their kind."""
    return scan_records(lines).select("file_name", "start_line", "end_line", "kind")


def xml_entity_decode(lines: DataFrame) -> DataFrame:
    """Lines holding '&' with every reference resolved; null text and ok false on an unknown name."""
    with_amp = lines.where(F.instr("text", "&") > 0)
    out = with_amp.select("file_name", "line_no", decode_references(F.col("text")).alias("text_out"))
    return out.withColumn("ok", F.col("text_out").isNotNull())


def xml_field_extract(lines: DataFrame) -> DataFrame:
    """Raw fields of every well-formed paper record without unknown entities."""
    p = parse_records(scan_records(lines))
    return p.where(F.col("well_formed") & ~F.col("bad_entity")).select(
        "file_name", "start_line", "kind", "pubkey", "title",
        F.col("author_list").alias("authors"), "venue", "year_text",
    )


def screen_records(parsed: DataFrame) -> DataFrame:
    """Parsed records with ``early_reason``: the first of the per-record checks that fails."""
    early = (
        F.when(~F.col("well_formed"), F.lit("malformed"))
        .when(F.col("bad_entity"), F.lit("bad_entity"))
        .when(~F.col("keyed"), F.lit("missing_key"))
    )
    return parsed.withColumn("early_reason", early)


def resolve_duplicates(screened: DataFrame) -> DataFrame:
    """Add ``reason``: the early reason, else ``duplicate_key`` when another passing record shares the key.

    Keys are compared over every record in ``screened``, across files.
    """
    passing = F.when(F.col("early_reason").isNull(), F.col("pubkey"))
    # Records that already failed carry no key to compare; each gets a group of
    # its own so that many rejects never gather in one task.
    own = F.concat_ws("\u0000", F.col("file_name"), F.col("start_line").cast("string"))
    same_key = F.count(passing).over(Window.partitionBy(passing.isNull(), F.coalesce(passing, own)))
    reason = F.coalesce(F.col("early_reason"), F.when(same_key > 1, F.lit("duplicate_key")))
    return screened.withColumn("reason", reason).drop("early_reason")


def resolve_stored_duplicates(screened: DataFrame) -> DataFrame:
    """As ``resolve_duplicates``, for screened records that are stored: only their keys are shuffled.

    Reading a stored table twice costs less than sending every record to its
    key's task. The keys that occur more than once are few and join back.
    """
    passing = screened.where(F.col("early_reason").isNull() & F.col("pubkey").isNotNull())
    repeated = passing.groupBy("pubkey").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    repeated = repeated.select(F.col("pubkey").alias("__key"), F.lit("duplicate_key").alias("__reason"))
    key = F.when(F.col("early_reason").isNull(), F.col("pubkey"))
    joined = screened.join(repeated, key == F.col("__key"), "left")
    return joined.withColumn("reason", F.coalesce("early_reason", "__reason")).drop("early_reason", "__key", "__reason")


def parse_dump(lines: DataFrame) -> DataFrame:
    """Every paper record with its parsed fields and ``reason`` (null when it loads)."""
    return resolve_duplicates(screen_records(parse_records(scan_records(lines))))


def loaded_papers(parsed: DataFrame) -> DataFrame:
    """The publication rows of the records that load."""
    ok = parsed.where(F.col("reason").isNull())
    return ok.select(
        "pubkey", "kind", "title",
        distinct_names(F.col("author_list")).alias("authors"),
        "venue", parse_year(F.col("year_text")).alias("year"),
    )


def rejected_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def ingest_dump(lines: DataFrame) -> DataFrame:
    """The typed publication table of the dump (no writes; see ``write_ingest``)."""
    return loaded_papers(parse_dump(lines))


def ingest_rejects(lines: DataFrame) -> DataFrame:
    """Paper records that cannot be loaded, with the first reason that applies."""
    return rejected_records(parse_dump(lines))


def title_markup_prefix(lines: DataFrame) -> DataFrame:
    """Each loaded paper's title cut at its first inline tag, per title element."""
    ok = parse_dump(lines).where(F.col("reason").isNull())
    return ok.select("pubkey", "title_prefix")


def line_counts(lines: DataFrame, field_elements=FIELD_ELEMENTS) -> DataFrame:
    """Per file, in one pass: paper start lines and other top-level records.

    Top-level starts are lines beginning with an element name that is not a
    field or inline element; the first of them in a file is the document
    root, which is not a record.
    """
    name = F.regexp_extract(F.col("text"), r"^<([A-Za-z_][A-Za-z0-9._:-]*)", 1)
    cand = (name != "") & ~name.isin(list(field_elements))
    paper = start_kind(F.col("text")) != ""
    first = F.min_by(F.struct(paper.alias("paper"), F.lit(True).alias("seen")), F.when(cand, F.col("line_no")))
    per = lines.groupBy("file_name").agg(
        F.count_if(paper).alias("starts"),
        F.count_if(cand & ~paper).alias("__other"),
        first.alias("__root"),
    )
    root_is_other = F.coalesce(F.col("__root.seen") & ~F.col("__root.paper"), F.lit(False))
    return per.select(
        "file_name", "starts",
        (F.col("__other") - F.when(root_is_other, 1).otherwise(0)).alias("other_records"),
    )


def _audit(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    per = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason").isNull()).alias("loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    out = line_counts(lines).join(per, "file_name", "left")
    return out.select(
        "file_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["records", "loaded", "rejected", "other_records", "starts"]],
    )


def ingest_record_audit(lines: DataFrame) -> DataFrame:
    """Per dump file: paper records found, loaded and rejected, and other top-level records."""
    return _audit(lines, parse_dump(lines)).drop("starts")


def dump_kind_counts(lines: DataFrame) -> DataFrame:
    """Top-level records per element kind, with and without a key, and distinct keys."""
    recs = top_level_records(lines)
    raw = raw_key(F.col("text"))
    key = F.coalesce(decode_references(raw), raw)
    return recs.select("kind", key.alias("key")).groupBy("kind").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("key").alias("keyed"),
        F.count_distinct("key").alias("distinct_keys"),
    )


class RecordCountMismatch(AssertionError):
    """Paper start tags and parsed records disagree for some file."""


def write_ingest(lines: DataFrame, table_path: str, quarantine_path: str, staging_path: str) -> DataFrame:
    """Parse the dump once, write the publication table and the quarantine, check the record count.

    Every screened record is written once to ``staging_path``; the table
    (partitioned by kind) and the quarantine are then read from it. Per
    file, paper start lines must equal loaded plus rejected records, so no
    record is lost silently; otherwise nothing is published. Returns the per-file audit.
    """
    screened = screen_records(parse_records(scan_records(lines)))
    write_new_table(screened, staging_path)
    staged = resolve_stored_duplicates(lines.sparkSession.read.schema(screened.schema).parquet(staging_path))
    audit = _audit(lines, staged)
    bad = audit.where(F.col("starts") != F.col("loaded") + F.col("rejected")).select("file_name").limit(5).collect()
    if bad:
        raise RecordCountMismatch(f"paper records lost in files: {[r[0] for r in bad]}")
    write_new_table(loaded_papers(staged), table_path, ["kind"])
    write_new_table(rejected_records(staged), quarantine_path)
    return audit.drop("starts")
