"""Compacted versions of a table that a stream goes on writing to.

Compaction leaves the stream's files and its log alone, so streaming readers follow the
table as before. Merged hours are written beside it, and a version names for each hour the
folder that holds it, and all of the stream's files that are merged so far. Batch readers
take the latest complete version, as a whole, and the files landed since. A compaction that
dies publishes nothing.

Only hours with newly landed files are rewritten, so the work follows the arrivals.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlake.operators.maintenance import null_safe_match
from eventlake.streaming.tables import complete_versions

TARGET_BYTES = 128 * 1024 * 1024
HOUR = ["date", "hour"]
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def hour_folder(date: str | None, hour: int | None) -> str:
    """The folder of an hour within its table."""
    return f"date={NO_VALUE if date is None else date}/hour={NO_VALUE if hour is None else hour}"


def versions_path(root: str, folder: str) -> str:
    """Where the versions of the bronze table ``folder`` below ``root`` are kept."""
    return f"{root.rstrip('/')}/_versions/{folder}"


class Version:
    """What one published version holds; an empty one if nothing was published yet.

    File and folder names pass through Spark's driver, as those of the table itself do
    whenever it is read.
    """

    def __init__(self, spark: SparkSession, path: str):
        live, self.next = complete_versions(spark, path, "/hours")
        # Hours that the next version adds; a compaction that died may have left some of its own.
        self.data = f"{path}/data/{self.next.rsplit('/', 1)[1]}-{uuid.uuid4().hex[:8]}"
        self.hours = spark.read.parquet(f"{live}/hours") if live else spark.createDataFrame(
            [], "date string, hour int, folder string")
        self.merged = {r[0] for r in spark.read.parquet(f"{live}/merged").collect()} if live else set()


def _read(spark: SparkSession, schema: StructType, base: str, paths: list[str]) -> DataFrame:
    """Rows of a table's folders or files with the file and its size; none for no paths."""
    if not paths:
        return spark.createDataFrame([], schema).withColumns(
            {"_file": F.lit(None).cast("string"), "_bytes": F.lit(None).cast("long")})
    return spark.read.schema(schema).option("basePath", base).parquet(*paths).select(
        *schema.fieldNames(), F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_size").alias("_bytes"))


def landed_files(spark: SparkSession, schema: StructType, table: str, merged: set[str]) -> list[str]:
    """The stream's committed files that are not merged yet."""
    files = spark.read.schema(schema).parquet(table).inputFiles()
    return sorted(set(map(unquote, files)) - merged)


def read_current(spark: SparkSession, schema: StructType, table: str, versions: str,
                 with_files: bool = False) -> DataFrame:
    """All rows of a table: those of its latest version and those landed since.

    ``with_files`` adds the columns ``_file`` and ``_bytes``.
    """
    version = Version(spark, versions)  # read first: files merged later still count as landed
    folders = [r[0] for r in version.hours.select("folder").collect()]
    rows = _read(spark, schema, f"{versions}/data", folders).unionByName(
        _read(spark, schema, table, landed_files(spark, schema, table, version.merged)))
    return rows if with_files else rows.drop("_file", "_bytes")


def compact(spark: SparkSession, schema: StructType, table: str, versions: str,
            target_bytes: int = TARGET_BYTES) -> bool:
    """Merge newly landed files into the hours they belong to and publish the result.

    An hour gets one file per ``target_bytes``, each written by one task. Returns whether
    there was anything to merge.
    """
    version = Version(spark, versions)
    files = landed_files(spark, schema, table, version.merged)
    if not files:
        return False
    landed = _read(spark, schema, table, files)
    touched = landed.select(*HOUR).distinct()
    match = null_safe_match(version.hours, touched, HOUR)
    old = [r[0] for r in version.hours.join(touched, match, "left_semi").select("folder").collect()]
    rows = landed.unionByName(_read(spark, schema, f"{versions}/data", old))
    write_hours(rows, version.data, target_bytes)
    publish(spark, version, touched, version.merged | set(files))
    return True


def write_hours(rows: DataFrame, path: str, target_bytes: int = TARGET_BYTES) -> None:
    """Write rows that carry ``_file`` and ``_bytes`` by hour, a file per ``target_bytes``."""
    slots = rows.select(*HOUR, "_file", "_bytes").distinct().groupBy(*HOUR).agg(
        F.greatest(F.lit(1), F.ceil(F.sum("_bytes") / target_bytes)).alias("_slots"))
    data = rows.drop("_file", "_bytes")
    # One row per hour: Spark broadcasts it below its threshold.
    sized = data.join(slots, null_safe_match(data, slots, HOUR)).select(
        *(data[c] for c in data.columns), "_slots")
    slot = F.pmod(F.xxhash64(*data.columns), F.col("_slots"))
    sized.withColumn("_slot", slot).repartition(*HOUR, "_slot").drop("_slot", "_slots") \
        .write.partitionBy(*HOUR).parquet(path)


def publish(spark: SparkSession, version: Version, touched: DataFrame, merged: set[str]) -> None:
    """Make the next version: ``touched`` hours from its own data, all others as before."""
    kept = version.hours.join(touched, null_safe_match(version.hours, touched, HOUR), "left_anti").collect()
    new = spark.read.schema("date string, hour int").parquet(version.data).distinct().collect()
    hours = [tuple(r) for r in kept] + [(*r, f"{version.data}/{hour_folder(*r)}") for r in new]
    spark.createDataFrame([(f,) for f in sorted(merged)], "file string").write.parquet(
        f"{version.next}/merged")
    spark.createDataFrame(hours, "date string, hour int, folder string").coalesce(1).write.parquet(
        f"{version.next}/hours")


def hour_report(rows: DataFrame, before: DataFrame) -> DataFrame:
    """Per hour the rows and files now and the rows ``before`` (date, hour, rows_first)."""
    now = rows.groupBy(*HOUR).agg(F.count("*").alias("rows"), F.count_distinct("_file").alias("files"))
    return now.join(before, null_safe_match(now, before, HOUR), "left").select(
        now["date"], now["hour"], F.coalesce("rows_first", F.lit(0)).alias("rows_first"), "rows", "files")
