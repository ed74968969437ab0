"""Session helpers: the shared working folder for checkpoints and scratch tables."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session that names none gets a private folder, registered with
    ``setCheckpointDir`` so that later calls and ``DataFrame.checkpoint`` agree on it.
    On a cluster such a folder would be on one machine only, so there the setting is
    required.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(_CONF, None)
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError(f"set {_CONF} to a folder that all machines share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventlake-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the working root for one run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` written once to a fresh shared folder and read back.

    This cuts the lineage: plans stay flat, a lost executor costs the running step
    only, and the size of the table is known to later joins, which Spark broadcasts
    below its threshold in bytes.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
