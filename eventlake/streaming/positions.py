"""Start-at-latest for topic sources without broker offsets.

Kafka's ``startingOffsets=latest`` skips what is already in a topic when a query
first starts. For a file-backed topic the same is done explicitly: at first start
the highest offset per partition of the records already present is saved next to
the checkpoint, and the stream keeps only records above it. A restart reuses the
saved positions, so they never move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.sources import read_messages
from eventlake.storage import list_names


def record_start_positions(spark: SparkSession, landing: str, positions: str) -> None:
    """Save max offset per (topic, partition) of the landed records, once."""
    if list_names(spark, positions):
        return  # positions of the first start are kept
    (read_messages(spark, landing).groupBy("topic", "partition")
        .agg(F.max("offset").alias("start_after")).write.parquet(positions))


def after_start_positions(records: DataFrame, spark: SparkSession, positions: str) -> DataFrame:
    """Records above their partition's start position (all of a new partition)."""
    start = spark.read.parquet(positions)
    # One row per topic partition: bounded by the brokers' partition count.
    return (records.join(F.broadcast(start), ["topic", "partition"], "left")
            .filter(F.col("start_after").isNull() | (F.col("offset") > F.col("start_after")))
            .drop("start_after"))
