"""Streaming window, dedup and batch-monitor jobs over replayed topics."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.feeds import AUTH, LISTEN, Feed
from eventlake.jobs.common import bronze
from eventlake.jobs.streams import archived, land
from eventlake.operators.decode import to_bronze
from eventlake.session import new_run_dir
from eventlake.sources import read_topic_files
from eventlake.storage import list_names
from eventlake.streaming.matching import first_plays, match_plays, unmatched_from_state
from eventlake.streaming.monitor import print_previews
from eventlake.streaming.sinks import DRAIN, batch_writer
from eventlake.streaming.windows import (
    ahead,
    artist_plays_sliding,
    count_artist_hours,
    count_user_hours,
    dedup_first_arrival,
    hourly_active_users,
    hourly_user_activity,
    artist_plays_from_state,
    final_windows,
    minute_counts,
    not_late,
    on_time,
    user_activity_from_state,
    write_windows,
)

IDENTITY = ["userId", "sessionId", "itemInSession", "ts"]


def _in_order(spark: SparkSession, tables: str, feed: Feed, run: str) -> DataFrame:
    """A feed's rows streamed in order of arrival, a quarter of the archive per micro-batch.

    The order matters for watermarks and first arrivals.
    """
    folder = land(spark, tables, feed.topic, run)
    files = [n for n in list_names(spark, folder) if n.startswith("part-")]
    source = read_topic_files(spark, folder, maxFilesPerTrigger=str(-(-len(files) // 4)))
    return to_bronze(source, feed, keep=("partition", "offset", "timestamp"))


def _listen_stream(spark: SparkSession, tables: str, run: str) -> DataFrame:
    return _in_order(spark, tables, LISTEN, run)


def _ahead(spark: SparkSession, tables: str) -> DataFrame:
    """Listens dated well after their arrival, which the streams leave out."""
    return ahead(bronze(spark, tables, LISTEN, keep=("timestamp",)))


def hourly_active_users_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Streaming listens and distinct users per one-hour event-time window."""
    run = new_run_dir(spark, "active-users")
    windows = hourly_user_activity(_listen_stream(spark, tables, run))
    write_windows(windows, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    per_user = final_windows(spark, f"{run}/out", f"{run}/checkpoint", windows.schema,
                             user_activity_from_state)
    # A NULL user is one group of the stream; its count carries the guests' listens.
    return hourly_active_users(per_user.unionByName(count_user_hours(_ahead(spark, tables))))


def artist_plays_sliding_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Streaming plays per artist in one-hour windows sliding every 15 minutes."""
    run = new_run_dir(spark, "artist-windows")
    windows = artist_plays_sliding(_listen_stream(spark, tables, run))
    write_windows(windows, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    plays = final_windows(spark, f"{run}/out", f"{run}/checkpoint", windows.schema,
                          artist_plays_from_state)
    return plays.unionByName(count_artist_hours(_ahead(spark, tables))) \
        .groupBy("window_start", "artist").agg(F.sum("plays").alias("plays"))


def signin_to_play_stream(spark: SparkSession, tables: str, limit: str = "1 hour") -> DataFrame:
    """Each successful sign-in with the first song played within ``limit`` after it."""
    run = new_run_dir(spark, "signins")
    pairs = match_plays(on_time(_in_order(spark, tables, AUTH, run)),
                        on_time(_in_order(spark, tables, LISTEN, run)), limit)
    write_windows(pairs, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    found = spark.read.schema(pairs.schema).parquet(f"{run}/out") \
        .unionByName(unmatched_from_state(spark, f"{run}/checkpoint"))
    # Rows dated well after their arrival stay out of the stream and are matched here.
    feeds = [not_late(bronze(spark, tables, feed, keep=("timestamp",))) for feed in (AUTH, LISTEN)]
    signins, plays = feeds
    return first_plays(found.unionByName(match_plays(ahead(signins), plays, limit))
                       .unionByName(match_plays(signins, ahead(plays), limit)))


def streaming_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Listens with one row per event identity, first arrival kept."""
    run = new_run_dir(spark, "dedup")
    stream = _listen_stream(spark, tables, run)
    schema = stream.schema
    out = f"{run}/out"
    (stream.writeStream.foreachBatch(dedup_first_arrival(IDENTITY, out, schema))
        .option("checkpointLocation", f"{run}/checkpoint").trigger(**DRAIN)
        .start().awaitTermination())
    return spark.read.schema(schema).parquet(out).select(*LISTEN.bronze_schema.fieldNames())


def batch_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Records per one-minute batch of the listen feed."""
    run = new_run_dir(spark, "minute-batches")
    out = f"{run}/counts"
    write = batch_writer(out)
    (archived(spark, tables, LISTEN.topic).writeStream
        .foreachBatch(lambda batch, batch_id: write(minute_counts(batch), batch_id))
        .option("checkpointLocation", f"{run}/checkpoint").trigger(**DRAIN).start().awaitTermination())
    counts = spark.read.schema("batch_minute timestamp, rows bigint").parquet(out)
    # A minute split across two replay batches is one live batch: add them up.
    return counts.groupBy("batch_minute").agg(F.sum("rows").alias("rows"))


def batch_preview(spark: SparkSession, tables: str, rows: int = 20) -> DataFrame:
    """Print up to ``rows`` listens of each one-minute batch; returns how many were shown. Writes no table."""
    shown = Counter()
    (archived(spark, tables, LISTEN.topic).writeStream
        .foreachBatch(lambda batch, _: shown.update(print_previews(batch, LISTEN, rows)))
        .option("checkpointLocation", f"{new_run_dir(spark, 'previews')}/checkpoint")
        .trigger(**DRAIN).start().awaitTermination())
    return spark.createDataFrame([(s, min(n, rows)) for s, n in shown.items()], "second bigint, preview_rows int") \
        .select(F.timestamp_seconds("second").alias("batch_minute"), "preview_rows")
