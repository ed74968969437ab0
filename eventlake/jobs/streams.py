"""Streaming jobs: bronze ingestion, scans and exports over a replayed topic archive.

A job streams the archived records of a topic from where they lie (``archived``). Only
queries that depend on the order of arrival land them first in a folder, as
arrival-ordered files (``land``). In production the same queries take ``read_topic``
(Kafka) instead. Streams run with the
``availableNow`` trigger here so that each job ends when the backlog is drained;
deployments use the one-minute processing-time trigger.
"""

from __future__ import annotations

from functools import reduce

from pandas import Timedelta
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import live
from eventlake.feeds import (
    AUTH,
    FEEDS,
    LISTEN,
    MESSAGE_TABLES,
    PAGE_VIEW,
    STATUS_CHANGE,
    Feed,
    struct,
)
from eventlake.functions import decode_payload, payload_text
from eventlake.jobs.common import messages, table_path
from eventlake.operators.decode import to_bronze
from eventlake.operators.maintenance import compact_hours
from eventlake.plans.activity import bronze_completeness
from eventlake.session import new_run_dir, staged
from eventlake.sources import read_topic_files, stage_topic_files
from eventlake.plans.users import CANCELLATION
from eventlake.storage import file_system
from eventlake.streaming.erasure import LiveTable, erase_users, superseded
from eventlake.streaming.pipelines import bronze_path, ingest, ingest_all, read_bronze
from eventlake.streaming.sinks import (
    DRAIN,
    ONE_MINUTE,
    export_csv,
    read_batches,
    read_export,
    write_batches,
)
from eventlake.streaming.versions import versions_path

def land(spark: SparkSession, tables: str, topic: str, run: str, files: int | None = None) -> str:
    """Replay a topic archive into a landing folder in arrival order; returns the folder."""
    folder = f"{run}/landing/{topic}"
    stage_topic_files(messages(spark, tables, topic), folder, files)
    return folder


def archived(spark: SparkSession, tables: str, topic: str) -> DataFrame:
    """A topic's archive as a stream, read where it lies, for queries that need no order.

    The path is a pattern, which the file source takes for a single file as well as for a
    folder of files.
    """
    return read_topic_files(spark, table_path(tables, MESSAGE_TABLES[topic])
                            .removesuffix(".parquet") + "[.]parquet")


def backlog_writers(spark: SparkSession) -> int:
    """Writing tasks for draining an archive: the session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ingest_feed(spark: SparkSession, tables: str, feed: Feed, run: str | None = None) -> DataFrame:
    """Drain one feed's topic into its bronze folder and read the table back."""
    run = run or new_run_dir(spark, f"ingest-{feed.name}")
    source = archived(spark, tables, feed.topic)
    ingest(source, feed, f"{run}/bronze", f"{run}/checkpoints", DRAIN,
           writers=backlog_writers(spark)).awaitTermination()
    return read_bronze(spark, feed, bronze_path(f"{run}/bronze", feed))


def status_change_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Status-change topic drained into its bronze table, read back."""
    return ingest_feed(spark, tables, STATUS_CHANGE)


def page_view_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Page-view topic drained into its bronze table, read back."""
    return ingest_feed(spark, tables, PAGE_VIEW)


def auth_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Sign-in topic drained into its bronze table, read back."""
    return ingest_feed(spark, tables, AUTH)


def listen_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Listen topic drained into its bronze table, read back."""
    return ingest_feed(spark, tables, LISTEN)


def ingest_everything(spark: SparkSession, tables: str, run: str) -> dict[Feed, str]:
    """Run the four ingests concurrently; returns each feed's bronze folder."""
    sources = {feed: archived(spark, tables, topic)
               for topic, feed in FEEDS.items()}
    ingest_all(sources, f"{run}/bronze", f"{run}/checkpoints", DRAIN,
               writers=backlog_writers(spark))
    return {feed: bronze_path(f"{run}/bronze", feed) for feed in FEEDS.values()}


def ingest_all_feeds(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per feed in the bronze tables after a concurrent run of all ingests."""
    paths = ingest_everything(spark, tables, new_run_dir(spark, "ingest-all"))
    counts = [read_bronze(spark, feed, path).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(feed.topic).alias("feed"), "rows")
              for feed, path in paths.items()]
    return reduce(DataFrame.unionByName, counts)


def status_change_batch_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Status changes through the per-micro-batch writer (flat folder per batch)."""
    run = new_run_dir(spark, "batch-ingest")
    source = archived(spark, tables, STATUS_CHANGE.topic)
    out = f"{run}/status_change_batches"
    write_batches(to_bronze(source, STATUS_CHANGE), out, f"{run}/checkpoint",
                  DRAIN).awaitTermination()
    return read_batches(spark, out, STATUS_CHANGE.bronze_schema)


def hour_clustered_write(spark: SparkSession, tables: str) -> DataFrame:
    """Page-view bronze files per hour: each hour of a micro-batch is one file."""
    bronze = ingest_feed(spark, tables, PAGE_VIEW)
    files = bronze.select("date", "hour", F.col("_metadata.file_path").alias("file"))
    return files.groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("file").alias("files"))


def bronze_hour_slice(spark: SparkSession, tables: str, date: str = "2026-03-05",
                      first_hour: int = 0, last_hour: int = 23) -> DataFrame:
    """Listen bronze rows of one date and hour range; only those folders are read."""
    bronze = ingest_feed(spark, tables, LISTEN)
    return bronze.filter((F.col("date") == date) & F.col("hour").between(first_hour, last_hour))


class SchemaMismatch(RuntimeError):
    """A bronze table read back does not have its feed's declared columns."""


def bronze_schema_check(spark: SparkSession, tables: str) -> DataFrame:
    """Declared columns of each bronze table, verified against the files written."""
    paths = ingest_everything(spark, tables, new_run_dir(spark, "schema-check"))
    rows = []
    for feed, path in paths.items():
        written = spark.read.parquet(path).schema  # as stored, partition types inferred
        stored = [(f.name, f.dataType.simpleString()) for f in written.fields
                  if f.name not in ("date", "hour")]
        if stored != [(n, t) for n, t in feed.bronze_fields if n not in ("date", "hour")] or \
                [f.name for f in written.fields][-2:] != ["date", "hour"]:
            raise SchemaMismatch(f"{feed.topic}: stored columns {stored} differ from the feed")
        declared = read_bronze(spark, feed, path).schema
        rows += [(feed.topic, i + 1, f.name, f.dataType.simpleString())
                 for i, f in enumerate(declared.fields)]
    return spark.createDataFrame(rows, "topic string, position int, column_name string, "
                                       "data_type string")


def listen_topic_export(spark: SparkSession, tables: str) -> DataFrame:
    """Raw listen records exported to CSV, then read back as text."""
    run = new_run_dir(spark, "export")
    source = archived(spark, tables, LISTEN.topic)
    export_csv(source, f"{run}/export", f"{run}/checkpoint", trigger=DRAIN).awaitTermination()
    return read_export(spark, f"{run}/export")


def binary_csv_export(spark: SparkSession, tables: str) -> DataFrame:
    """Raw sign-in records exported losslessly as base64 CSV, then decoded back."""
    run = new_run_dir(spark, "export-b64")
    source = archived(spark, tables, AUTH.topic)
    export_csv(source, f"{run}/export", f"{run}/checkpoint", binary=True,
               trigger=DRAIN).awaitTermination()
    return read_export(spark, f"{run}/export", binary=True)


def rebuild_bronze_from_export(spark: SparkSession, tables: str) -> DataFrame:
    """Listen bronze rebuilt from the CSV export instead of the topic."""
    run = new_run_dir(spark, "rebuild")
    source = archived(spark, tables, LISTEN.topic)
    export_csv(source, f"{run}/export", f"{run}/checkpoint", trigger=DRAIN).awaitTermination()
    exported = read_export(spark, f"{run}/export").select(
        F.col("value").cast("binary").alias("value"))
    out = f"{run}/bronze/{LISTEN.folder}"
    to_bronze(exported, LISTEN).write.partitionBy("date", "hour").parquet(out)
    return read_bronze(spark, LISTEN, out)


def bronze_compaction(spark: SparkSession, tables: str,
                      target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Compact the listen bronze table's hours; rows per hour before and after."""
    run = new_run_dir(spark, "compaction")
    source = read_topic_files(spark, land(spark, tables, LISTEN.topic, run, files=16),
                              maxFilesPerTrigger="4")
    ingest(source, LISTEN, f"{run}/bronze", f"{run}/checkpoints", DRAIN,
           writers=backlog_writers(spark)).awaitTermination()
    path = bronze_path(f"{run}/bronze", LISTEN)
    return compact_hours(spark, LISTEN, path, f"{run}/compacted/{LISTEN.folder}", target_bytes)


def bronze_hour_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per feed and hour expected from the topics against the bronze tables
    landed by a concurrent ingest of all four feeds."""
    paths = ingest_everything(spark, tables, new_run_dir(spark, "completeness"))
    landed = {feed.topic: read_bronze(spark, feed, path) for feed, path in paths.items()}
    expected = {topic: to_bronze(messages(spark, tables, topic), feed)
                for topic, feed in FEEDS.items()}
    return bronze_completeness(expected, landed)


def live_ingest_launch(spark: SparkSession, tables: str) -> DataFrame:
    """The live ingests over the archives in the broker's place, stopped once all has landed."""
    run = new_run_dir(spark, "live")
    queries = live.start(lambda topic: archived(spark, tables, topic), f"{run}/bronze",
                         f"{run}/checkpoints")
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    trigger_ms = int(Timedelta(ONE_MINUTE["processingTime"]).total_seconds() * 1000)
    counts = [read_bronze(spark, feed, bronze_path(f"{run}/bronze", feed)).agg(
        F.lit(feed.topic).alias("topic"), F.lit(trigger_ms).cast("long").alias("trigger_ms"),
        F.lit(feed.folder).alias("sink"), F.lit(feed.topic).alias("checkpoint"),
        F.count("*").alias("rows")) for feed in live.LIVE_FEEDS]
    return reduce(DataFrame.unionByName, counts)


def cancelled_users(spark: SparkSession, tables: str) -> DataFrame:
    """Users who confirmed a cancellation, also those whose id needs 64 bits."""
    event = decode_payload(payload_text("value"), struct([("page", "string"), ("userId", "bigint")]))
    return messages(spark, tables, STATUS_CHANGE.topic).select(event.alias("e")).select("e.*") \
        .where(F.col("page") == CANCELLATION).select("userId")


def user_data_erasure(spark: SparkSession, tables: str, users: DataFrame | None = None) -> DataFrame:
    """The four bronze tables without the users who cancelled; rows kept and erased per date."""
    run = new_run_dir(spark, "erasure")
    live_tables = [LiveTable(feed, path, versions_path(f"{run}/bronze", feed.folder))
                   for feed, path in ingest_everything(spark, tables, run).items()]
    account = staged(erase_users(spark, live_tables, cancelled_users(spark, tables) if users is None else users),
                     "account")
    for table in live_tables:  # written by this run
        fs = file_system(spark, run)
        for path in superseded(spark, table):
            fs.delete(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path), True)
    return account
