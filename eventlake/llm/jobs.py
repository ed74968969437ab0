"""Runnable jobs of the text operators: (spark, folder of input tables) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import (audit, codebooks, leaks, licences, lines, minhash, neardup, packing, private,
                           quality, rules, tokens, warc)
from eventlake.llm.common import table
from eventlake.session import staged


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones.

    A fifth of all ids (``held_out``) never enters the model, so that its labels can
    measure the score. ``predicted`` is 1 from a score of 0.3 on.
    """
    docs = table(spark, tables, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = quality.fit_quality(docs, table(spark, tables, "labels").where(~held_out))
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of the rule table for every document."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    return rules.apply_rules(docs).select(
        "doc_id", *(f"measures.{k}" for k in rules.COUNTS), "base_failed", "kept", "broken")


def token_counts(spark: SparkSession, tables: str, tokenizer: str | None = None,
                 limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    The default tokenizer is the byte-level BPE file in the folder ``TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = table(spark, tables, "documents").select("doc_id", "text")
    return tokens.count_tokens(docs, path).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain benchmark items, with the items and how much of each."""
    return leaks.find_leaks(table(spark, tables, "documents"), table(spark, tables, "benchmark")) \
        .select("doc_id", "item_id", "containment")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return neardup.near_duplicates(table(spark, tables, "documents").select("doc_id", "text"))


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the runs of lines that an earlier document or place has."""
    return lines.without_repeats(table(spark, tables, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document lies in training sequences of up to 4,096 words."""
    return packing.pack(table(spark, tables, "documents")).drop("text")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page written to web archives and read back, with its verified digest."""
    pages = table(spark, tables, "pages")
    paths = warc.write_archives(warc.mark_revisits(pages), warc.archive_folder(pages))
    page = F.regexp_extract("record_id", "^urn:page:(.*)$", 1)
    return warc.read_archives(paths, keep_payload=False).select(
        F.nullif(page, F.lit("")).cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.regexp_extract("refers_to", r"(\d+)$", 1).try_cast("long").alias("refers_to"),
        "error")


def licence_notices(spark: SparkSession, tables: str) -> DataFrame:
    """The licence paragraphs of every document with their families."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    return licences.find_licences(docs, licences.fit_licences(docs))


def private_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts and places."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    return private.find_private(docs, private.fit_field(docs)).select("doc_id", "private.*")


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding as a code of four bytes, with its error and that of all with its label."""
    vectors, width = codebooks.usable_vectors(table(spark, tables, "embeddings"), "embedding")
    books = codebooks.learn_codebooks(vectors, width)
    coded = staged(codebooks.encode(vectors.select("vec_id", "label", "vector"), books), "codes")
    by_label = staged(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.alias("c").join(by_label.alias("l"), F.expr("c.label <=> l.label")).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks.digest(books)).alias("codebooks_sha256"))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five text filters remove from each source, in every order of application."""
    failures = audit.find_failures(table(spark, tables, "documents"))
    return audit.interactions(failures, table(spark, tables, "labels"))


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near-duplicates of every document and whether it is the one to keep."""
    return minhash.near_duplicates(table(spark, tables, "documents"))
