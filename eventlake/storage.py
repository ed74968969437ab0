"""Minimal storage access through the session's Hadoop file system client, so the same code
works for local paths, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``."""
    sc = spark.sparkContext
    return sc._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(sc._jsc.hadoopConfiguration())


def list_children(spark: SparkSession, path: str) -> list:
    """Statuses of the direct children of ``path``; empty if it does not exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = file_system(spark, path)
    return list(fs.listStatus(p)) if fs.exists(p) else []


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path``; empty if it does not exist."""
    return [s.getPath().getName() for s in list_children(spark, path)]
