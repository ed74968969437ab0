"""Bronze ingestion: one streaming query per feed, run alone or all together.

The chain per feed is: topic stream -> payload text -> typed record -> flat
columns -> event_time/date/hour -> cluster by hour -> partitioned Parquet append.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventlake.feeds import Feed
from eventlake.operators.decode import to_bronze
from pyspark.sql import functions as F

from eventlake.functions import utc_date
from eventlake.plans.quality import quarantine
from eventlake.streaming.sinks import ONE_MINUTE, guard_checkpoint, write_bronze


BATCH_METRICS = "bronze_batch"


def bronze_path(root: str, feed: Feed) -> str:
    return f"{root.rstrip('/')}/{feed.folder}"


def checkpoint_path(root: str, feed: Feed) -> str:
    return f"{root.rstrip('/')}/{feed.topic}"


def ingest(
    records: DataFrame,
    feed: Feed,
    bronze_root: str,
    checkpoint_root: str,
    trigger: dict | None = None,
    salt_buckets: int = 1,
    writers: int | None = None,
) -> StreamingQuery:
    """Start the bronze ingest of one feed from a stream of its topic records.

    ``writers`` fixes the number of writing tasks per micro-batch (see
    ``cluster_by_hour``); set it when draining a backlog of many hours.
    """
    rows = to_bronze(records, feed, keep=("timestamp",))
    # Gathered while the batch is written (no second read): rows, rows without an
    # event time, and rows arriving more than a day after their event.
    rows = rows.observe(
        BATCH_METRICS, F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("event_time").isNull(), 1)).alias("untimed"),
        F.count(F.when(F.col("timestamp") > F.col("event_time") + F.expr("INTERVAL 1 DAY"), 1))
        .alias("late")).drop("timestamp")
    return write_bronze(
        rows, bronze_path(bronze_root, feed),
        checkpoint_path(checkpoint_root, feed), trigger or ONE_MINUTE,
        query_name=f"bronze_{feed.topic}", salt_buckets=salt_buckets, writers=writers)


def quarantine_path(root: str, feed: Feed) -> str:
    """Quarantine folder of a feed, beside its bronze folder under the same root."""
    return f"{root.rstrip('/')}/_quarantine/{feed.folder}"


def ingest_quarantine(
    records: DataFrame,
    feed: Feed,
    bronze_root: str,
    checkpoint_root: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Stream a feed's bad payloads (with their reason) into its quarantine folder.

    Runs next to ``ingest`` on the same topic with its own checkpoint; the bronze
    table still holds every record (bad payloads as all-NULL rows), so bad rows
    are counted in both places and never silently lost. Partitioned by the
    arrival date of the record.
    """
    bad = quarantine(records.withColumn("arrival_date", utc_date("timestamp")), feed,
                     keep=("arrival_date",))
    path = quarantine_path(bronze_root, feed)
    ckpt = f"{checkpoint_root.rstrip('/')}/_quarantine/{feed.topic}"
    guard_checkpoint(records.sparkSession, path, ckpt)
    return (bad.writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", ckpt).partitionBy("arrival_date")
            .outputMode("append").trigger(**(trigger or ONE_MINUTE))
            .queryName(f"quarantine_{feed.topic}").start())


def batch_metrics(query: StreamingQuery) -> list[dict]:
    """Per micro-batch id, the rows, untimed and late counts the ingest observed."""
    out = []
    for p in query.recentProgress:
        m = p.observedMetrics.get(BATCH_METRICS)
        if m is not None:
            out.append({"batch_id": p.batchId, **m.asDict()})
    return out


def read_bronze(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """A bronze table with its declared schema (``date`` stays text).

    A folder written by the streaming sink is read through the sink's log, so
    files of unfinished or failed batches are never seen.
    """
    return spark.read.schema(feed.bronze_schema).parquet(path)


def run_together(queries: list[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait for concurrent queries; the first failure stops the rest and is raised.

    Returns when every query has finished (bounded triggers); with continuous
    triggers it blocks until one fails or is stopped.
    """
    try:
        while True:
            for q in queries:
                err = q.exception()
                if err is not None:
                    raise err
            if all(not q.isActive for q in queries):
                for q in queries:  # a query may fail just before turning inactive
                    if q.exception() is not None:
                        raise q.exception()
                return
            time.sleep(poll_seconds)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def start_all(
    sources: dict[Feed, DataFrame],
    bronze_root: str,
    checkpoint_root: str,
    trigger: dict | None = None,
    salt_buckets: int = 1,
    writers: int | None = None,
) -> list[StreamingQuery]:
    """Start one named ingest query per feed in the same session, or none if one fails to."""
    queries: list[StreamingQuery] = []
    try:
        for feed, records in sources.items():
            queries.append(ingest(records, feed, bronze_root, checkpoint_root, trigger,
                                  salt_buckets, writers))
    except Exception:
        for q in queries:
            q.stop()
        raise
    return queries


def ingest_all(sources: dict[Feed, DataFrame], bronze_root: str, checkpoint_root: str,
               trigger: dict | None = None, salt_buckets: int = 1, writers: int | None = None) -> None:
    """Run the queries of ``start_all`` until all finish or one fails."""
    run_together(start_all(sources, bronze_root, checkpoint_root, trigger, salt_buckets, writers))
