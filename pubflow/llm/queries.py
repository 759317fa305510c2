"""The text operators applied to the stored tables: ``query(spark, table folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubflow.llm import (
    byte_bpe, collocations, line_dedup, main_text, mixing, neighbours, ngram_join, personal_data, quality_classifier, quality_rules,
    secret_scan, spelling, toxicity,
)
from pubflow.llm.learning import fold
from pubflow.llm.spans import how_many, written_form


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mix takes from each document, next to its source's target."""
    plan = mixing.plan_mix(_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measurements and whether the current rule policy keeps it."""
    ledger = quality_rules.rule_ledger(_table(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"),
        quality_rules.passes("v1").alias("kept"),
        "failed",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score, by a model that never saw the labels of the held-out third."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train(docs, _table(spark, folder, "labels"), hold_out=1)
    return model.score(docs, ["doc_id"]).select(
        "doc_id", (fold(F.col("doc_id")) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def quality_judgements(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality by its text and its source, and whether it is accepted."""
    docs = _table(spark, folder, "documents")
    classifier = quality_classifier.train(docs, _table(spark, folder, "labels"))
    return quality_classifier.judge(docs, classifier).select("doc_id", "source", "lang", "evidence", "quality", "accepted")


def byte_bpe_digests(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to.

    The ranks come from ``ranks_file``, by default a file in the folder that TOKENIZER_DIR names.
    """
    ranks = byte_bpe.read_ranks(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = byte_bpe.encode_documents(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    decoded = byte_bpe.decoder(ranks)(F.col("ids"))
    return coded.select(
        "doc_id", byte_bpe.count(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded, 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's secrets: counts and a digest of the certain ones, and the places of all."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *[how_many(F.col("strong"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(written_form(F.col("strong")), 256).alias("base_sha256"),
        written_form(F.concat("strong", "linked")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's personal data: counts and a digest of strict matches, and the places of all redactions."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    return found.select(
        "doc_id", *[how_many(F.col("strict"), k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")],
        F.sha2(written_form(F.col("strict")), 256).alias("base_sha256"),
        written_form(F.concat("strict", "selected")).alias("spans"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of shingles and the smallest id in its group of near duplicates."""
    return ngram_join.group_similar(_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the lines that another line already says."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "text", "removed")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one, by inner product."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.search(vectors, F.col("vec_id") % 20 == 0, 20)


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Each frequent word with the more usual spelling it is a variant of; one run of letters in 199 first loses a letter."""
    return spelling.group_variants(_table(spark, folder, "documents"), slip_every=199)


def best_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.find_phrases(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page, without what surrounds it."""
    pages = main_text.extract(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("long"))
