"""Streaming window and dedup jobs against batch computations of their definitions."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlake.feeds import LISTEN
from eventlake.jobs import windows
from eventlake.jobs.common import bronze
from tests.compare import assert_same


def _timed(spark, tables):
    rows = bronze(spark, tables, LISTEN, keep=("partition", "offset", "timestamp"))
    return rows.filter(F.col("event_time").isNotNull()
                       & (F.col("event_time") >= F.col("timestamp") - F.expr("INTERVAL 4 DAYS")))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_active_users(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    want = _timed(spark, tables).groupBy(F.window("event_time", "1 hour").start.alias("window_start")) \
        .agg(F.count(F.lit(1)).alias("listens"), F.count_distinct("userId").alias("users"))
    assert_same(windows.hourly_active_users_stream(spark, tables), want.toPandas())


def test_artist_sliding_windows(spark, data_root):
    tables = f"{data_root}/odd"
    rows = _timed(spark, tables).filter(F.col("artist").isNotNull())
    want = rows.groupBy(F.window("event_time", "1 hour", "15 minutes").start.alias("window_start"),
                        "artist").agg(F.count(F.lit(1)).alias("plays"))
    assert_same(windows.artist_plays_sliding_stream(spark, tables), want.toPandas())


def test_streaming_dedup_keeps_first_arrival(spark, data_root):
    tables = f"{data_root}/odd"
    rows = bronze(spark, tables, LISTEN, keep=("partition", "offset", "timestamp"))
    rows = rows.filter(F.col("event_time").isNull()
                       | (F.col("event_time") >= F.col("timestamp") - F.expr("INTERVAL 4 DAYS")))
    ident = ["userId", "sessionId", "itemInSession", "ts"]
    ok = F.col("userId").isNotNull() & F.col("sessionId").isNotNull() \
        & F.col("itemInSession").isNotNull() & F.col("ts").isNotNull()
    w = Window.partitionBy(*ident).orderBy("timestamp", "partition", "offset")
    first = rows.filter(ok).withColumn("r", F.row_number().over(w)).filter("r = 1").drop("r")
    want = first.unionByName(rows.filter(~ok)).select(*LISTEN.bronze_schema.fieldNames())
    assert_same(windows.streaming_dedup(spark, tables), want.toPandas())


def test_wrong_clock_loses_no_listens(spark, tmp_path):
    # Made-up listens, one an hour; one of them is dated 2100.
    start = 1_772_323_200
    rows = [(None, json.dumps({"ts": 1000 * (4_102_444_800 if i == 30 else start + 3600 * i),
                               "userId": 7, "artist": "a"}).encode(),
             "listen_events", 0, i, datetime.fromtimestamp(start + 3600 * i + 5, timezone.utc), 0)
            for i in range(80)]
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                          "timestamp timestamp, timestampType int") \
        .write.parquet(f"{tmp_path}/listen_messages.parquet")
    got = windows.hourly_active_users_stream(spark, str(tmp_path)).agg(F.sum("listens"), F.sum("users"))
    assert tuple(got.first()) == (80, 80)
    plays = windows.artist_plays_sliding_stream(spark, str(tmp_path))
    assert plays.agg(F.sum("plays")).first()[0] == 4 * 80
