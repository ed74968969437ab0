"""Input loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.feeds import FEEDS, MESSAGE_TABLES, Feed
from eventlake.operators.decode import to_bronze
from eventlake.sources import read_messages

RECORD_COLUMNS = ("partition", "offset", "timestamp")


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def messages(spark: SparkSession, tables: str, topic: str) -> DataFrame:
    """Archived records of one topic."""
    return read_messages(spark, table_path(tables, MESSAGE_TABLES[topic]))


def bronze(spark: SparkSession, tables: str, feed: Feed, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze rows of a feed computed from its records (same transform as ingest)."""
    return to_bronze(messages(spark, tables, feed.topic), feed, keep)


def all_bronze(spark: SparkSession, tables: str, keep: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    return {topic: bronze(spark, tables, feed, keep) for topic, feed in FEEDS.items()}


def all_messages(spark: SparkSession, tables: str) -> dict[str, DataFrame]:
    return {topic: messages(spark, tables, topic) for topic in FEEDS}


def listing(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, "lake_files"))
