"""Jobs over the lake's storage listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.jobs.common import listing
from eventlake.plans import lake

# Name node of the lake the listing was taken from.
LAKE_ROOT = "hdfs://lake-nn.example.internal:8020"
EVENTS_ROOT = LAKE_ROOT + "/bronze/events"


def lake_inventory(spark: SparkSession, tables: str, root: str = EVENTS_ROOT) -> DataFrame:
    """Direct children of a storage root as File or Directory entries."""
    return lake.inventory(listing(spark, tables), root)


def small_file_report(spark: SparkSession, tables: str, root: str = LAKE_ROOT,
                      small_bytes: int = 1 << 20) -> DataFrame:
    """Bronze data files, bytes and small files per feed, date and hour."""
    return lake.small_files(listing(spark, tables), root, small_bytes)


def storage_usage_by_feed(spark: SparkSession, tables: str, root: str = LAKE_ROOT) -> DataFrame:
    """Files and bytes per lake area, dataset and kind of file."""
    return lake.storage_usage(listing(spark, tables), root)


def checkpoint_progress(spark: SparkSession, tables: str, root: str = LAKE_ROOT) -> DataFrame:
    """Latest planned and committed micro-batch of each stream checkpoint."""
    return lake.checkpoint_progress(listing(spark, tables), root)
