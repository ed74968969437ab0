"""Storage listings of a lake root, as DataFrames of (path, length, modification_time).

The listing is made by Spark's ``binaryFile`` source with recursive lookup,
selecting only file metadata (the ``content`` column is never read), so it runs
distributed over Hadoop-compatible storage. That source skips names starting
with ``_`` or ``.`` and zero-byte files; listings taken by other tools (a file
system audit export, say) can be passed to the same reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every data file below ``root``: full path, size and last modification."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(root))
    return files.select("path", "length",
                        F.col("modificationTime").alias("modification_time"))
