"""Streaming sinks for bronze tables, per-batch folders and raw CSV exports.

Every sink is checkpointed: a restart on the same checkpoint resumes after the
last committed micro-batch, so no record is lost or written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.operators.decode import cluster_by_hour
from eventlake.storage import list_names

ONE_MINUTE = {"processingTime": "1 minute"}
DRAIN = {"availableNow": True}

# CSV options that keep text exactly: no trimming, quotes escaped by doubling,
# an explicit NULL marker distinct from the empty string.
CSV_NULL = "\\N"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": CSV_NULL,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "emptyValue": ""}


class CheckpointMismatch(RuntimeError):
    """A sink already holds data but the checkpoint is new."""


def guard_checkpoint(spark: SparkSession, sink: str, checkpoint: str) -> None:
    """Refuse to start when ``sink`` holds anything and ``checkpoint`` has planned no batch.

    Batch ids would restart at 0 and the file sink would skip ids it has already
    logged, silently dropping data; a per-batch writer would overwrite old batches; and
    the file sink's log would hide rows that a batch job wrote. A checkpoint that planned
    a batch but did not commit it is the right one after a crash: Spark runs the batch again.
    """
    if list_names(spark, sink) and not list_names(spark, f"{checkpoint}/offsets"):
        raise CheckpointMismatch(
            f"{sink} already holds data but checkpoint {checkpoint} has planned no batch; "
            "restore the original checkpoint or write to a new folder")


def write_bronze(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
    salt_buckets: int = 1,
    writers: int | None = None,
) -> StreamingQuery:
    """Append bronze rows as Parquet under ``date=/hour=`` folders.

    Each hour of a micro-batch is written by one task (``cluster_by_hour``); late
    rows simply add files to the hour they belong to. Exactly-once through the file
    sink's own log (``_spark_metadata``), which readers of ``path`` trust.
    """
    guard_checkpoint(df.sparkSession, path, checkpoint)
    writer = (cluster_by_hour(df, salt_buckets, writers).writeStream.format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint)
              .partitionBy("date", "hour").outputMode("append")
              .trigger(**(trigger or ONE_MINUTE)))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def batch_writer(path: str, partition_by: tuple[str, ...] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=<id>``.

    A replayed batch id replaces its own folder, never appends, so replays are
    harmless. Read the folder back with ``read_batches``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        w = batch.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{path}/batch_id={batch_id}")
    return write


def write_batches(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Stream into one unpartitioned Parquet folder per micro-batch id."""
    guard_checkpoint(df.sparkSession, path, checkpoint)
    writer = (df.writeStream.foreachBatch(batch_writer(path))
              .option("checkpointLocation", checkpoint).trigger(**(trigger or ONE_MINUTE)))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows written by ``write_batches``, without the batch id."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _base64(c: str) -> F.Column:
    # Spark may wrap long base64 text in lines; a CSV field should not.
    return F.regexp_replace(F.base64(F.col(c)), r"[\r\n]", "")


def _escaped(c: str) -> F.Column:
    """Text that looks like the NULL marker, with one more backslash."""
    return F.regexp_replace(F.col(c).cast("string"), r"\A(\\+N)\z", r"\\$1").alias(c)


def _unescaped(c: str) -> F.Column:
    return F.regexp_replace(c, r"\A\\(\\+N)\z", "$1").alias(c)


def export_columns(records: DataFrame, binary: bool = False) -> DataFrame:
    """key and value as text: UTF-8, or base64 of the exact bytes when ``binary``."""
    if binary:
        return records.select(_base64("key").alias("key"), _base64("value").alias("value"))
    return records.select(_escaped("key"), _escaped("value"))


def export_csv(
    records: DataFrame,
    path: str,
    checkpoint: str,
    binary: bool = False,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append raw records (undecoded) as CSV part files with a ``key,value`` header.

    A rerun on the checkpoint exports only records not yet written and never
    erases earlier files.
    """
    guard_checkpoint(records.sparkSession, path, checkpoint)
    writer = export_columns(records, binary).writeStream.format("csv")
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    writer = (writer.option("path", path).option("checkpointLocation", checkpoint)
              .outputMode("append").trigger(**(trigger or ONE_MINUTE)))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def read_export(spark: SparkSession, path: str, binary: bool = False) -> DataFrame:
    """Read a CSV export back: text, or the original bytes in base64 mode."""
    reader = spark.read.schema("key string, value string")
    for k, v in CSV_READ_OPTIONS.items():
        reader = reader.option(k, v)
    df = reader.csv(path)
    if binary:
        return df.select(F.unbase64("key").alias("key"), F.unbase64("value").alias("value"))
    return df.select(_unescaped("key"), _unescaped("value"))
