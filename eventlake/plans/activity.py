"""Volume, activity and arrival reports across the four feeds.

``by_topic`` arguments map a topic name to that feed's bronze rows joined to their
record columns (``timestamp``, ``partition``, ``offset`` where a report needs them).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions import event_time_from_ms, utc_date

HLL_LG_K = 14


def tagged(by_topic: dict[str, DataFrame], cols: list[str]) -> DataFrame:
    """Union of the feeds with a ``topic`` column; ids widened to 64 bits."""
    parts = []
    for topic, df in by_topic.items():
        sel = [F.lit(topic).alias("topic")]
        for c in cols:
            if c in ("userId", "sessionId"):
                sel.append(F.col(c).cast("bigint").alias(c))
            elif c in df.columns:
                sel.append(F.col(c))
            else:
                sel.append(F.lit(None).cast("string").alias(c))
        parts.append(df.select(*sel))
    return reduce(DataFrame.unionByName, parts)


def hourly_feed_volume(by_topic: dict[str, DataFrame]) -> DataFrame:
    rows = tagged(by_topic, ["date", "hour", "userId"])
    return rows.groupBy("topic", "date", "hour").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("userId").alias("users"))


def daily_active_users(by_topic: dict[str, DataFrame]) -> DataFrame:
    """Distinct users per date and feed, plus topic 'all' for the union of feeds."""
    rows = tagged(by_topic, ["date", "userId"]) \
        .filter(F.col("date").isNotNull() & F.col("userId").isNotNull())
    # One scan, both groupings: (date, topic) and (date).
    agg = rows.groupingSets([["date", "topic"], ["date"]], "date", "topic") \
        .agg(F.count_distinct("userId").alias("users"), F.grouping("topic").alias("g"))
    return agg.select("date", F.when(F.col("g") == 1, F.lit("all")).otherwise(F.col("topic"))
                      .alias("topic"), "users")


def approx_daily_active_users(page_views: DataFrame) -> DataFrame:
    rows = page_views.filter(F.col("date").isNotNull() & F.col("userId").isNotNull())
    return rows.groupBy("date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("userId").cast("bigint"), HLL_LG_K))
        .alias("users_estimate"))


def _delay_seconds() -> F.Column:
    return (F.unix_micros("timestamp") - F.unix_micros("event_time")) / 1e6


def arrival_lateness_hourly(by_topic: dict[str, DataFrame]) -> DataFrame:
    rows = tagged(by_topic, ["timestamp", "event_time", "date", "hour"]) \
        .filter(F.col("event_time").isNotNull())
    d = _delay_seconds()
    bucket = (F.when(d < 0, "early").when(d < 60, "under_1m").when(d < 3600, "under_1h")
              .when(d < 86400, "under_1d").otherwise("later"))
    return rows.groupBy("topic", "date", "hour", bucket.alias("bucket")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def arrival_delay_percentiles(by_topic: dict[str, DataFrame], accuracy: int = 10000) -> DataFrame:
    rows = tagged(by_topic, ["timestamp", "event_time", "date"]) \
        .filter(F.col("event_time").isNotNull())
    return rows.groupBy("topic", "date").agg(
        F.percentile_approx(_delay_seconds(), [0.5, 0.95, 0.99], accuracy).alias("q"),
        F.count(F.lit(1)).alias("rows"),
    ).select("topic", "date", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
             F.col("q")[2].alias("p99"), "rows")


def feed_freshness(by_topic: dict[str, DataFrame]) -> DataFrame:
    """Latest arrival and latest plausible event time per topic partition."""
    rows = tagged(by_topic, ["partition", "timestamp", "event_time"])
    last = rows.groupBy("topic", "partition").agg(F.max("timestamp").alias("last_arrival"))
    # One row per topic partition: bounded by the brokers' partition count.
    joined = rows.join(F.broadcast(last), ["topic", "partition"])
    ev = joined.groupBy("topic", "partition", "last_arrival").agg(
        F.max(F.when(F.col("event_time") <= F.col("last_arrival"), F.col("event_time")))
        .alias("last_event_time"))
    lag = F.floor((F.unix_micros("last_arrival") - F.unix_micros("last_event_time")) / 1e6)
    return ev.select("topic", "partition", "last_arrival", "last_event_time",
                     lag.cast("bigint").alias("lag_seconds"))


def activity_timeline(by_topic: dict[str, DataFrame]) -> DataFrame:
    """All feeds in one table of common columns; ``detail`` summarises the event."""
    parts = []
    for topic, df in by_topic.items():
        if "artist" in df.columns:
            detail = F.concat(F.col("artist"), F.lit(" - "), F.col("song"))
        elif "success" in df.columns:
            detail = F.when(F.col("success"), "success").when(~F.col("success"), "failure")
        else:
            detail = F.lit(None).cast("string")
        page = F.col("page") if "page" in df.columns else F.lit(None).cast("string")
        parts.append(df.select(
            F.lit(topic).alias("topic"), "event_time", "date", "hour",
            F.col("userId").cast("bigint").alias("userId"),
            F.col("sessionId").cast("bigint").alias("sessionId"),
            "level", "itemInSession", page.alias("page"), detail.alias("detail")))
    return reduce(DataFrame.unionByName, parts)


def auth_failure_rate_hourly(auth: DataFrame) -> DataFrame:
    rows = auth.filter(F.col("date").isNotNull()).distinct()
    agg = rows.groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(~F.col("success"), 1)).alias("failures"),
        F.count(F.when(F.col("success").isNull(), 1)).alias("unknown"),
        F.count_distinct("userId").alias("users"))
    known = F.col("attempts") - F.col("unknown")
    return agg.select("date", "hour", "attempts", "failures", "unknown",
                      F.when(known != 0, F.col("failures") / known).alias("failure_rate"),
                      "users")


def login_burst_detection(auth: DataFrame, failures: int = 5, span_seconds: int = 600) -> DataFrame:
    """Sessions with ``failures`` or more failed sign-ins within ``span_seconds``."""
    rows = auth.filter((F.col("success") == F.lit(False)) & F.col("sessionId").isNotNull()
                       & F.col("event_time").isNotNull()).distinct()
    t = F.unix_seconds("event_time")
    w = Window.partitionBy("sessionId").orderBy(t).rangeBetween(0, span_seconds)
    counted = rows.withColumn("in_window", F.count(F.lit(1)).over(w))
    per = counted.groupBy("sessionId").agg(
        F.max("userId").alias("userId"), F.min("event_time").alias("first_failure"),
        F.max("event_time").alias("last_failure"), F.count(F.lit(1)).alias("failures"),
        F.max("in_window").alias("max_in_window"))
    return per.filter(F.col("max_in_window") >= failures) \
        .select("sessionId", "userId", "first_failure", "last_failure", "failures", "max_in_window")


def error_page_rate(page_views: DataFrame) -> DataFrame:
    rows = page_views.filter(F.col("date").isNotNull() & F.col("page").isNotNull()).distinct()
    agg = rows.groupBy("date", "page").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status").between(400, 599), 1)).alias("errors"),
        F.count(F.when(F.col("status").between(300, 399), 1)).alias("redirects"))
    return agg.withColumn("error_rate", F.col("errors") / F.col("requests"))


def user_agent_share(page_views: DataFrame) -> DataFrame:
    rows = page_views.filter(F.col("userAgent").isNotNull()).distinct()
    return rows.groupBy("userAgent").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("userId").alias("users"),
        F.count(F.when(F.col("userId").isNull(), 1)).alias("guest_views"))


def listen_without_page_view(listens: DataFrame, page_views: DataFrame) -> DataFrame:
    """Keys (sessionId, itemInSession, ts) present in only one of the two feeds."""
    key = ["sessionId", "itemInSession", "ts"]

    def side(df: DataFrame, is_listen: bool) -> DataFrame:
        rows = df.filter(F.col("sessionId").isNotNull() & F.col("itemInSession").isNotNull()
                         & F.col("ts").isNotNull())
        if not is_listen:
            rows = rows.filter(F.col("page") == "NextSong")
        return rows.select(F.col("sessionId").cast("bigint").alias("sessionId"),
                           "itemInSession", "ts", F.lit(is_listen).alias("is_listen"),
                           F.col("userId").cast("bigint").alias("userId"), "event_time")

    both = side(listens, True).unionByName(side(page_views, False))
    agg = both.groupBy(*key).agg(
        F.max(F.col("is_listen").cast("int")).alias("l"),
        F.min(F.col("is_listen").cast("int")).alias("lo"),
        F.max("userId").alias("userId"), F.min("event_time").alias("event_time"))
    return agg.filter(F.col("l") == F.col("lo")).select(
        *key, F.when(F.col("l") == 1, "listen_only").otherwise("view_only").alias("side"),
        "userId", "event_time")


def level_change_daily(status_changes: DataFrame) -> DataFrame:
    rows = status_changes.filter(F.col("date").isNotNull()) \
        .dropDuplicates(["userId", "sessionId", "ts", "page"])
    return rows.groupBy("date", "page").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("userId").alias("users"))


def new_registrations_daily(by_topic: dict[str, DataFrame]) -> DataFrame:
    """Users by the registration date of their latest event."""
    rows = tagged(by_topic, ["userId", "registration", "event_time"]) \
        .filter(F.col("userId").isNotNull() & F.col("registration").isNotNull())
    latest = rows.groupBy("userId").agg(F.max_by(
        "registration",
        F.struct(F.col("event_time").isNotNull(), "event_time", "registration")).alias("reg"))
    return latest.groupBy(utc_date(event_time_from_ms("reg")).alias("reg_date")) \
        .agg(F.count(F.lit(1)).alias("users"))


def upgrade_funnel_daily(page_views: DataFrame, status_changes: DataFrame) -> DataFrame:
    """Sessions that viewed the Upgrade page, and how many submitted an upgrade.

    A session enters the funnel at its first 'Upgrade' page view (its date is the
    date of that view) and converts when the status-change feed has a
    'Submit Upgrade' for the same sessionId at or after that time.
    """
    views = (page_views.filter((F.col("page") == "Upgrade") & F.col("sessionId").isNotNull()
                               & F.col("event_time").isNotNull())
             .groupBy(F.col("sessionId").cast("bigint").alias("sessionId"))
             .agg(F.min("event_time").alias("first_view")))
    submits = (status_changes.filter((F.col("page") == "Submit Upgrade")
                                     & F.col("sessionId").isNotNull()
                                     & F.col("event_time").isNotNull())
               .select(F.col("sessionId").cast("bigint").alias("sessionId"),
                       F.col("event_time").alias("submitted")))
    joined = views.join(submits, "sessionId", "left").groupBy("sessionId", "first_view").agg(
        F.max((F.col("submitted") >= F.col("first_view")).cast("int")).alias("converted"))
    per_day = joined.groupBy(utc_date("first_view").alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.coalesce("converted", F.lit(0))).cast("bigint").alias("converted"))
    return per_day.withColumn("conversion_rate", F.col("converted") / F.col("sessions"))


def bronze_completeness(expected: dict[str, DataFrame], landed: dict[str, DataFrame]) -> DataFrame:
    """Rows each feed hour should hold (decoded from its records) against the rows
    found in its bronze table; ``missing`` and ``extra`` are zero for a complete
    table. Hours are matched with NULL equal to NULL (untimed rows)."""
    def counts(by_topic: dict[str, DataFrame], name: str) -> DataFrame:
        return tagged(by_topic, ["date", "hour"]).groupBy("topic", "date", "hour") \
            .agg(F.count(F.lit(1)).alias(name))
    e, g = counts(expected, "expected"), counts(landed, "landed")
    same = (e["topic"] == g["topic"]) & e["date"].eqNullSafe(g["date"]) \
        & e["hour"].eqNullSafe(g["hour"])
    j = e.join(g, same, "full_outer")
    exp, got = F.coalesce("expected", F.lit(0)), F.coalesce("landed", F.lit(0))
    return j.select(
        F.coalesce(e["topic"], g["topic"]).alias("topic"),
        F.coalesce(e["date"], g["date"]).alias("date"),
        F.coalesce(e["hour"], g["hour"]).alias("hour"),
        exp.alias("expected"), got.alias("landed"),
        F.greatest(exp - got, F.lit(0)).alias("missing"),
        F.greatest(got - exp, F.lit(0)).alias("extra"))
