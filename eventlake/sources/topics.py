"""Topic sources.

A record has the broker source's columns (key, value, topic, partition, offset,
timestamp, timestampType). In production the records come from Kafka through
``read_topic``; archived records are Parquet files with the same columns, read as a
batch (``read_messages``) or as a stream (``read_topic_files``). Everything
downstream is the same code either way.

``read_topic`` needs the ``spark-sql-kafka-0-10`` package matching the Spark build
on the classpath; it is not exercised by the tests.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from eventlake.storage import file_system, list_children

# Records of one landing file in a large archive.
FILE_RECORDS = 500_000

ENVELOPE = StructType([
    StructField("key", BinaryType(), True),
    StructField("value", BinaryType(), True),
    StructField("topic", StringType(), True),
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("timestamp", TimestampType(), True),
    StructField("timestampType", IntegerType(), True),
])


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    **options: str,
) -> DataFrame:
    """Stream one Kafka topic.

    ``starting_offsets`` applies only to a query's first start; afterwards its
    checkpoint decides. Extra options (``maxOffsetsPerTrigger``, ``minPartitions``,
    ``failOnDataLoss`` ...) pass through unchanged.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def read_messages(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """Archived topic records as a batch DataFrame.

    Like the Kafka source's ``minPartitions``: when the files yield fewer scan
    splits than ``min_partitions`` (default: the cluster's parallelism), for
    example a few files of one row group each, the records are spread
    round-robin so that JSON decoding runs on every core. Large archives already
    have more splits and are left as they are (no shuffle).
    """
    df = spark.read.schema(ENVELOPE).parquet(path)
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        df = df.repartition(want)
    return df


def read_topic_files(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Archived topic records landing in a folder, read as a stream.

    Each new file is picked up once; the query's checkpoint remembers which.
    ``maxFilesPerTrigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(ENVELOPE)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.parquet(path)


def stage_topic_files(records: DataFrame, folder: str, files: int | None = None) -> int:
    """Append records to a landing folder as Parquet files, in arrival order.

    Records are range-partitioned by (timestamp, partition, offset), so each file holds one
    arrival interval; there are at least ``files`` of them, by default as many as the archive has
    scan splits and at least eight. One task sorts the records of a file, so large archives get
    more files, of ``FILE_RECORDS`` each. Returns how many were written. The file stream source takes new files by modification time. Files are
    written at once by many tasks, so their times are set in the order of their intervals
    afterwards: a reader limited by ``maxFilesPerTrigger`` then sees the records like a topic
    replayed in order. Appending again adds newer files.
    """
    spark = records.sparkSession
    earlier = {s.getPath().getName(): s.getModificationTime() for s in list_children(spark, folder)}
    files = max(files or max(8, records.rdd.getNumPartitions()), math.ceil(records.count() / FILE_RECORDS))
    # One file needs no range sampling: gather it into one partition and sort.
    spread = records.repartition(1) if files == 1 else \
        records.repartitionByRange(files, "timestamp", "partition", "offset")
    (spread.sortWithinPartitions("timestamp", "partition", "offset")
        .write.mode("append").parquet(folder))
    written = sorted((s for s in list_children(spark, folder) if s.getPath().getName() not in earlier
                      and s.getPath().getName().startswith("part-")),
                     key=lambda s: s.getPath().getName())  # part-00000, part-00001, ...
    start = max([*earlier.values(), *(s.getModificationTime() - len(written) for s in written)], default=0)
    for i, status in enumerate(written, 1):
        file_system(spark, folder).setTimes(status.getPath(), start + i, -1)
    return len(written)
