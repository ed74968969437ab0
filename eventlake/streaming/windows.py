"""Event-time windows, deduplication and batch monitoring on bronze streams.

Windowed counts run with a watermark in append mode: a window's row is written
once the watermark passes its end, and its state is then dropped, so state stays
bounded and checkpointed. Windows still open when a bounded replay ends are not
lost: ``final_windows`` adds them from the query's state store (Spark's
``statestore`` reader over the checkpoint) to the rows already appended.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions import floor_time
from eventlake.operators.maintenance import date_folders
from eventlake.streaming.sinks import DRAIN, guard_checkpoint
from eventlake.storage import list_names

LATE_LIMIT = "4 days"
AHEAD_LIMIT = "1 hour"


def on_time(rows: DataFrame, limit: str = LATE_LIMIT) -> DataFrame:
    """Rows with an event time from ``limit`` before to ``AHEAD_LIMIT`` after their arrival."""
    return rows.filter(F.col("event_time").between(
        F.col("timestamp") - F.expr(f"INTERVAL {limit}"),
        F.col("timestamp") + F.expr(f"INTERVAL {AHEAD_LIMIT}")))


def not_late(rows: DataFrame, limit: str = LATE_LIMIT) -> DataFrame:
    """Rows with an event time at most ``limit`` before their arrival, or after it."""
    return rows.filter(F.col("event_time") >= F.col("timestamp") - F.expr(f"INTERVAL {limit}"))


def watermarked(rows: DataFrame, column: str = "event_time", limit: str = LATE_LIMIT) -> DataFrame:
    """Rows of ``on_time`` with a watermark that none of them falls behind.

    The newest event may be dated ``AHEAD_LIMIT`` after its arrival and the next row be
    ``limit`` late, so the watermark trails by both.
    """
    return rows.withWatermark(column, f"{limit} {AHEAD_LIMIT}")


def ahead(rows: DataFrame, limit: str = AHEAD_LIMIT) -> DataFrame:
    """Rows dated more than ``limit`` after their arrival, as by a wrong clock.

    One of them would move the watermark past all honest rows, so streams leave them out;
    their windows are added when the result is read.
    """
    return rows.filter(F.col("event_time") > F.col("timestamp") + F.expr(f"INTERVAL {limit}"))


def write_windows(windows: DataFrame, path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Append closed windows as Parquet (append mode, checkpointed state)."""
    guard_checkpoint(windows.sparkSession, path, checkpoint)
    return (windows.writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or DRAIN)).start())


def final_windows(spark: SparkSession, path: str, checkpoint: str, schema,
                  from_state: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows appended so far plus the windows still held in the query's state.

    ``from_state`` maps the state store's ``key``/``value`` structs to the output
    columns. Appended windows have left the state, so nothing is counted twice.
    """
    emitted = spark.read.schema(schema).parquet(path)
    state = spark.read.format("statestore").load(checkpoint)
    return emitted.unionByName(from_state(state).select(*schema.fieldNames()))


def _first_value(state: DataFrame) -> F.Column:
    """The single aggregate held in each state row's value struct."""
    return F.col("value." + state.schema["value"].dataType.fieldNames()[0])


def hourly_user_activity(rows: DataFrame, late_limit: str = LATE_LIMIT) -> DataFrame:
    """Listens per (one-hour event-time window, user), as a streaming aggregate.

    The state holds one counter per window and user, dropped once the watermark
    passes the window; ``hourly_active_users`` finishes the distinct count.
    ``user_activity_from_state`` reads the windows still open.
    """
    return count_user_hours(watermarked(on_time(rows, late_limit), limit=late_limit))


def count_user_hours(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.window("event_time", "1 hour").alias("w"), "userId") \
        .agg(F.count(F.lit(1)).alias("n")) \
        .select(F.col("w.start").alias("window_start"), "userId", "n")


def _key(state: DataFrame, i: int) -> F.Column:
    """The i-th grouping key of each state row (the window is the first)."""
    return F.col("key." + state.schema["key"].dataType.fieldNames()[i])


def user_activity_from_state(state: DataFrame) -> DataFrame:
    return state.select(_key(state, 0)["start"].alias("window_start"),
                        _key(state, 1).alias("userId"), _first_value(state).alias("n"))


def artist_plays_from_state(state: DataFrame) -> DataFrame:
    return state.select(_key(state, 0)["start"].alias("window_start"),
                        _key(state, 1).alias("artist"), _first_value(state).alias("plays"))


def hourly_active_users(per_user: DataFrame) -> DataFrame:
    """Listens and distinct users per window from (window, user) counts, which may repeat."""
    return per_user.groupBy("window_start", "userId").agg(F.sum("n").alias("n")) \
        .groupBy("window_start").agg(
        F.sum("n").alias("listens"), F.count("userId").alias("users"))


def artist_plays_sliding(rows: DataFrame, late_limit: str = LATE_LIMIT) -> DataFrame:
    """Plays per artist in one-hour windows sliding every fifteen minutes (streaming)."""
    return count_artist_hours(watermarked(on_time(rows, late_limit), limit=late_limit))


def count_artist_hours(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("artist").isNotNull()).groupBy(F.window("event_time", "1 hour", "15 minutes").alias("w"), "artist") \
        .agg(F.count(F.lit(1)).alias("plays")) \
        .select(F.col("w.start").alias("window_start"), "artist", "plays")


def dedup_first_arrival(identity: Sequence[str], path: str, schema,
                        late_limit: str = LATE_LIMIT) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function keeping the first arrival of each event identity.

    Rows with any NULL identity part pass through. Within a batch the earliest
    record (timestamp, partition, offset) of an identity wins; identities already
    written by earlier batches are dropped. The identity includes ``ts``, so only
    the output's folders for the batch's own event dates are read - the state is
    the output table itself, bounded by the watermark. The table is partitioned
    by date, hour and batch id; a replayed batch replaces its own partitions.
    """
    ident_ok = F.lit(True)
    for c in identity:
        ident_ok = ident_ok & F.col(c).isNotNull()
    out_cols = schema.fieldNames()

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Too-late rows are dropped; rows without an event time cannot be late.
        rows = batch.filter(F.col("event_time").isNull()
                            | (F.col("event_time")
                               >= F.col("timestamp") - F.expr(f"INTERVAL {late_limit}")))
        w = Window.partitionBy(*identity).orderBy("timestamp", "partition", "offset")
        first = rows.filter(ident_ok).withColumn("_r", F.row_number().over(w)) \
            .filter("_r = 1").drop("_r")
        folders = []
        if list_names(spark, path):
            dates = [r[0] for r in first.select("date").distinct().collect()]
            folders = date_folders(spark, path, dates)
        if folders:
            seen = (spark.read.schema(schema).option("basePath", path).parquet(*folders)
                    .filter(F.col("batch_id") < batch_id).select(*identity))
            first = first.join(seen, list(identity), "left_anti")
        out = first.unionByName(rows.filter(~ident_ok)).select(*out_cols) \
            .withColumn("batch_id", F.lit(batch_id))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("date", "hour", "batch_id").parquet(path))
    return run


def minute_counts(batch: DataFrame) -> DataFrame:
    """Rows per arrival minute of one micro-batch."""
    return batch.groupBy(floor_time("timestamp", 60).alias("batch_minute")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def inactivity_sessions_stream(page_views: DataFrame, gap_minutes: int = 30,
                               late_limit: str = LATE_LIMIT) -> DataFrame:
    """Streaming form of ``plans.sessions.inactivity_sessions`` with session windows.

    Repeated rows are dropped within the watermark (the event time is part of the
    row, so the dedup state expires with it), then events of a user merge into one
    session while gaps stay within ``gap_minutes``. In append mode a session is
    emitted once the watermark passes its end; number sessions per user with
    ``number_sessions`` when reading the output.
    """
    rows = (page_views.filter(F.col("sessionId").isNotNull() & F.col("event_time").isNotNull()
                              & F.col("userId").isNotNull())
            .withWatermark("event_time", late_limit)
            .dropDuplicates([c for c in page_views.columns])
            .withColumn("userId", F.col("userId").cast("bigint")))
    return rows.groupBy("userId", F.session_window("event_time", f"{gap_minutes} minutes")).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events")).drop("session_window")


def number_sessions(sessions: DataFrame) -> DataFrame:
    """Add ``seq`` = 1, 2, ... per user in time order to emitted sessions."""
    w = Window.partitionBy("userId").orderBy("session_start")
    return sessions.withColumn("seq", F.row_number().over(w)) \
        .select("userId", "seq", "session_start", "session_end", "events")
