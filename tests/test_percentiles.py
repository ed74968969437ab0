"""Approximate percentile and sketch reports against exact values and their bounds."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventlake.feeds import FEEDS, LISTEN, PAGE_VIEW
from eventlake.jobs import reports
from eventlake.jobs.common import bronze


def rank_ok(values, v, q, slack):
    """True when v's rank range meets the exact rank of quantile q within slack."""
    s = sorted(values)
    n = len(s)
    target = max(1, math.ceil(q * n))  # 1-based rank of the exact answer
    lo = sum(1 for x in s if x < v) + 1
    hi = sum(1 for x in s if x <= v)
    return lo - slack <= target <= hi + slack


def test_artist_duration_percentiles(spark, tables):
    rows = bronze(spark, tables, LISTEN).filter(
        F.col("artist").isNotNull() & F.col("song").isNotNull() & (F.col("duration") > 0)) \
        .select("artist", "song", "duration").distinct().collect()
    by_artist = defaultdict(list)
    for r in rows:
        by_artist[r.artist].append(r.duration)
    got = reports.artist_duration_percentiles(spark, tables).collect()
    assert len(got) == len(by_artist)
    for r in got:
        vals = by_artist[r.artist]
        assert r.tracks == len(vals)
        slack = 0 if len(vals) < 100 else 0.01 * len(vals)
        assert rank_ok(vals, r.p50, 0.5, slack) and rank_ok(vals, r.p90, 0.9, slack), r


def test_arrival_delay_percentiles(spark, tables):
    delays = defaultdict(list)
    for topic, feed in FEEDS.items():
        rows = bronze(spark, tables, feed, keep=("timestamp",)).filter(
            F.col("event_time").isNotNull()).select(
            "date", ((F.unix_micros("timestamp") - F.unix_micros("event_time")) / 1e6).alias("d"))
        for r in rows.collect():
            delays[(topic, r.date)].append(r.d)
    got = reports.arrival_delay_percentiles(spark, tables).collect()
    assert {(r.topic, r.date) for r in got} == set(delays)
    for r in got:
        vals = delays[(r.topic, r.date)]
        assert r.rows == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert rank_ok(vals, v, q, 0.01 * len(vals)), (r, q)


def test_sketch_estimates_within_bounds(spark, tables):
    pv = bronze(spark, tables, PAGE_VIEW).filter(
        F.col("date").isNotNull() & F.col("userId").isNotNull())
    exact = {r.date: r.n for r in pv.groupBy("date").agg(
        F.count_distinct("userId").alias("n")).collect()}
    for r in reports.approx_daily_active_users(spark, tables).collect():
        assert abs(r.users_estimate - exact[r.date]) <= 0.06 * exact[r.date]
    listens = bronze(spark, tables, LISTEN).distinct().filter(
        F.col("date").isNotNull() & F.col("artist").isNotNull() & F.col("song").isNotNull())
    n = listens.count()
    plays = {(r.artist, r.song): r.c for r in
             listens.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("c")).collect()}
    top = reports.approx_top_songs(spark, tables).collect()
    assert len(top) <= 100
    for r in top:
        assert abs(r.plays_estimate - plays[(r.artist, r.song)]) <= 0.001 * n
    listed = {(r.artist, r.song) for r in top}
    assert all(k in listed for k, c in plays.items() if c > 0.01 * n)
    songs = {r.date: r.n for r in listens.groupBy("date").agg(
        F.count_distinct("artist", "song").alias("n")).collect()}
    for r in reports.approx_distinct_songs(spark, tables).collect():
        assert abs(r.songs_estimate - songs[r.date]) <= 0.06 * songs[r.date]
