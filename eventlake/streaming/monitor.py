"""Per-micro-batch monitoring: batch id, row count and a short preview."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.feeds import Feed
from eventlake.functions import floor_time
from eventlake.operators.decode import decode

log = logging.getLogger(__name__)


def report_batch(batch: DataFrame, batch_id: int, preview_rows: int = 20) -> int:
    """Print a batch's id, row count and up to ``preview_rows`` rows; returns the count.

    The batch is persisted for the two actions, so its source is read once; cells
    are cut to 20 characters like the console sink.
    """
    batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = batch.count()
        print(f"batch {batch_id}: {n} rows")
        batch.show(preview_rows, truncate=True)
        return n
    finally:
        batch.unpersist()


def monitor(stream: DataFrame, checkpoint: str, trigger: dict | None = None,
            preview_rows: int = 20) -> StreamingQuery:
    """Watch a stream: report each micro-batch, write no table."""
    return (stream.writeStream
            .foreachBatch(lambda b, i: report_batch(b, i, preview_rows))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def minute_previews(records: DataFrame, feed: Feed, rows: int = 20) -> DataFrame:
    """Up to ``rows`` records of each arrival minute, decoded: batch_minute, ``n`` from 1, ``line``.

    Cells longer than 20 characters are cut to 17 and three dots. Each task keeps its own
    first records of a minute before they are compared, and only those shown are decoded.
    """
    minute = Window.partitionBy("batch_minute").orderBy("partition", "offset")
    first = records.withColumn("batch_minute", floor_time("timestamp", 60)) \
        .withColumn("n", F.row_number().over(minute)).where(F.col("n") <= rows)
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in feed.field_names]
    return decode(first, feed, keep=("batch_minute", "n")).select("batch_minute", "n", F.concat_ws(" | ", *[
        F.when(F.length(c) > 20, F.concat(F.substring(c, 1, 17), F.lit("..."))).otherwise(c) for c in cells])
        .alias("line"))


def print_previews(records: DataFrame, feed: Feed, rows: int = 20) -> dict[int, int]:
    """Print a preview of each arrival minute; returns the rows shown by epoch second of the minute.

    Minutes come to the driver a partition at a time, each with ``rows`` lines at most.
    """
    shown = {}
    blocks = minute_previews(records, feed, rows).groupBy("batch_minute").agg(
        F.sort_array(F.collect_list(F.struct("n", "line"))).alias("lines")) \
        .select(F.unix_seconds("batch_minute").alias("second"), F.col("batch_minute").cast("string").alias("minute"),
                "lines.line")
    for block in blocks.toLocalIterator():
        print(f"--- {block['minute']} ---", " | ".join(feed.field_names), *block["line"], sep="\n")
        shown[block["second"]] = len(block["line"])
    return shown
