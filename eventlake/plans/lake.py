"""Reports over a recursive storage listing of the lake (path, length,
modification_time): inventory, small files, storage use and checkpoint progress."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _below(root: str) -> tuple[Column, Column]:
    """(is below root, path relative to root) for a root without trailing slash."""
    prefix = root + "/"
    inside = F.col("path").startswith(prefix)
    rel = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    return inside, rel


def inventory(listing: DataFrame, root: str) -> DataFrame:
    """Direct children of ``root`` as 'File' or 'Directory' entries."""
    root = root.rstrip("/")
    inside, rel = _below(root)
    child = F.concat(F.lit(root + "/"), F.substring_index(rel, "/", 1))
    rows = listing.filter(inside).select(child.alias("child"), "path")
    return rows.groupBy(F.col("child").alias("path")).agg(
        F.max((F.col("path") == F.col("child")).cast("int")).alias("is_file")
    ).select("path", F.when(F.col("is_file") == 1, "File").otherwise("Directory")
             .alias("entry_type"))


def small_files(listing: DataFrame, root: str, small_bytes: int = 1 << 20) -> DataFrame:
    """Bronze data files, bytes and small files per feed, date and hour."""
    inside, rel = _below(root.rstrip("/") + "/bronze/events")
    m = r"^([^/]+)/date=([^/]*)/hour=([^/]*)/(.*)$"
    rows = listing.filter(inside).select(rel.alias("rel"), "length").filter(F.col("rel").rlike(m))
    rows = rows.select(
        F.regexp_extract("rel", m, 1).alias("feed"), F.regexp_extract("rel", m, 2).alias("date"),
        F.regexp_extract("rel", m, 3).alias("hour"),
        F.regexp_extract("rel", r"^[^/]+/(.*)$", 1).alias("after_feed"), "length")
    name = F.substring_index("after_feed", "/", -1)
    data = rows.filter(name.startswith("part-") & name.endswith(".parquet")
                       & ~F.col("after_feed").rlike(r"(^|/)[_.]"))
    return data.groupBy("feed", "date", "hour").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"),
        F.count(F.when(F.col("length") < small_bytes, 1)).alias("small_files"),
    ).withColumn("avg_bytes", F.col("bytes") / F.col("files"))


def storage_usage(listing: DataFrame, root: str) -> DataFrame:
    """Files and bytes per top-level area, dataset and kind of file."""
    inside, rel = _below(root.rstrip("/"))
    segs = F.split(rel, "/")
    n = F.size(segs)
    dirs = F.slice(segs, 1, n - 1)
    area = segs[0]

    def dir_seg(i: int) -> Column:  # the i-th segment (0-based) if it is a directory
        return F.when(n - 1 > i, segs[i])

    dataset = (F.when(area.isin("bronze", "checkpoints"), dir_seg(2))
               .when(area == "exports", dir_seg(1)))
    name = F.element_at(segs, -1)
    kind = (F.when(F.array_contains(dirs, "_temporary"), "temporary")
            .when(F.array_contains(dirs, "_spark_metadata"), "sink_log")
            .when(area == "checkpoints", "checkpoint")
            .when(name.endswith(".parquet") | name.endswith(".csv"), "data")
            .otherwise("other"))
    rows = listing.filter(inside).select(area.alias("area"), dataset.alias("dataset"),
                                         kind.alias("kind"), "length")
    return rows.groupBy("area", "dataset", "kind").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def checkpoint_progress(listing: DataFrame, root: str) -> DataFrame:
    """Latest planned and committed micro-batch of each stream checkpoint."""
    inside, rel = _below(root.rstrip("/") + "/checkpoints/bronze")
    m = r"^([^/]+)/(offsets|commits)/([0-9]+)$"
    rows = listing.filter(inside).select(rel.alias("rel"), "modification_time") \
        .filter(F.col("rel").rlike(m))
    rows = rows.select(F.regexp_extract("rel", m, 1).alias("topic"),
                       F.regexp_extract("rel", m, 2).alias("log"),
                       F.regexp_extract("rel", m, 3).try_cast("bigint").alias("n"),
                       "modification_time").filter(F.col("n").isNotNull())
    commit = F.col("log") == "commits"
    agg = rows.groupBy("topic").agg(
        F.max(F.when(~commit, F.col("n"))).alias("last_planned"),
        F.max(F.when(commit, F.col("n"))).alias("last_committed"),
        F.max_by(F.when(commit, F.col("modification_time")),
                 F.when(commit, F.col("n"))).alias("last_commit_time"))
    pending = (F.col("last_planned") > F.col("last_committed")) | F.col("last_committed").isNull()
    return agg.select("topic", "last_planned", "last_committed", pending.alias("pending"),
                      "last_commit_time")
