"""Data-quality jobs over the archived topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.feeds import FEEDS, LISTEN
from eventlake.jobs.common import RECORD_COLUMNS, all_messages, bronze, messages
from eventlake.jobs.streams import archived
from eventlake.plans import quality
from eventlake.session import new_run_dir
from eventlake.streaming.pipelines import ingest_quarantine, quarantine_path
from eventlake.streaming.sinks import DRAIN


def _per_feed(spark: SparkSession, tables: str):
    return [(feed, messages(spark, tables, topic)) for topic, feed in FEEDS.items()]


def malformed_payload_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Bad listen payloads streamed into the quarantine folder beside bronze."""
    run = new_run_dir(spark, "quarantine")
    source = archived(spark, tables, LISTEN.topic)
    ingest_quarantine(source, LISTEN, f"{run}/bronze", f"{run}/checkpoints", DRAIN) \
        .awaitTermination()
    table = spark.read.schema("partition int, offset bigint, value string, reason string, "
                              "arrival_date string").parquet(quarantine_path(f"{run}/bronze", LISTEN))
    return table.select("partition", "offset", "value", "reason")


def decode_error_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Bad payloads per feed, arrival date and reason."""
    return quality.decode_error_summary(_per_feed(spark, tables))


def schema_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Undeclared payload keys per feed and arrival date; declared keys never sent."""
    return quality.schema_drift(spark, _per_feed(spark, tables))


def duplicate_payload_report(spark: SparkSession, tables: str) -> DataFrame:
    """Identical payloads found at two or more positions of a topic."""
    return quality.duplicate_payloads(all_messages(spark, tables))


def offset_gap_report(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of missing offsets inside each topic partition."""
    return quality.offset_gaps(all_messages(spark, tables))


def partition_offset_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Offset range, records, repeats, arrival span and NULL keys per partition."""
    return quality.partition_offset_ranges(all_messages(spark, tables))


def key_skew_report(spark: SparkSession, tables: str) -> DataFrame:
    """The ten heaviest record keys per topic and their share of its rows."""
    return quality.key_skew(all_messages(spark, tables))


def event_time_range_guard(spark: SparkSession, tables: str) -> DataFrame:
    """Listen records whose event time is missing or implausible."""
    return quality.event_time_problems(bronze(spark, tables, LISTEN, RECORD_COLUMNS))
