"""From raw documents to packed training sequences, in stages.

Each stage takes what the one before it wrote. Stages but the last return the columns of
the ``documents`` table; the last returns a row per piece of text with its place in a
training sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import leaks, lines, neardup, packing, quality
from eventlake.llm.common import own_prefix, table
from eventlake.session import new_run_dir, staged


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality score, learned from the labelled ones, does not reject."""
    model = quality.fit_quality(docs, table(spark, tables, "labels"))
    score = own_prefix(docs)
    return quality.score_quality(docs, model, score=score).where(F.col(score) >= 0.3).drop(score)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without passages of 50 words or more that occurred before."""
    deleted = own_prefix(docs)
    kept = lines.without_repeats(docs, deleted=deleted)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col(deleted) == 0, F.col("n_chars")).otherwise(
            F.length("text")).cast(docs.schema["n_chars"].dataType))
    return kept.drop(deleted)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of similar documents the one with the smallest id.

    Documents without words or without an id belong to no group and stay.
    """
    groups = neardup.near_duplicates(docs.select("doc_id", "text"))
    others = staged(groups.where("doc_id <> component_id").select("doc_id").distinct(), "others")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return leaks.without_leaks(docs, table(spark, tables, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The text of all documents in pieces, each with its place in a training sequence."""
    return packing.pack(docs)


STAGES = [
    ("quality", good_quality),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again."""
    folder = new_run_dir(spark, "corpus")
    docs = table(spark, tables, "documents")
    for i, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{i}-{name.replace(' ', '-')}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
