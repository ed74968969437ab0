"""Data-quality reports over topic records: bad payloads, drift, repeats, gaps, skew."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.feeds import Feed
from eventlake.functions import (
    MAX_TS_MS,
    MIN_TS_MS,
    decode_payload,
    is_single_object,
    payload_keys,
    payload_text,
    raw_fields,
    utc_date,
)
from eventlake.operators.sequence import with_previous


def with_payload_checks(records: DataFrame, feed: Feed) -> DataFrame:
    """Add ``reason``: why a record's payload does not decode cleanly, or NULL.

    First match wins: 'empty' (NULL or no bytes), 'not_object' (not exactly one
    JSON object), 'wrong_type' (a declared non-string field holds a value of the
    wrong kind), 'no_ts' (ts missing or null). The typed and raw parses are made
    once per record in their own projection, then compared field by field.
    """
    text = payload_text("value")
    parsed = records.withColumns({
        "_text": text,
        "_typed": decode_payload(text, feed.schema),
        "_raw": raw_fields(text, feed.schema),
        "_object": is_single_object(text),
    })
    mistyped = [F.col(f"_raw.{n}").isNotNull() & F.col(f"_typed.{n}").isNull()
                for n, t in feed.fields if t != "string"]
    reason = (F.when(F.col("value").isNull() | (F.length("value") == 0), "empty")
              .when(~F.col("_object"), "not_object")
              .when(reduce(lambda a, b: a | b, mistyped), "wrong_type")
              .when(F.col("_raw.ts").isNull(), "no_ts"))
    return parsed.withColumn("reason", reason).drop("_typed", "_raw", "_object")


def quarantine(records: DataFrame, feed: Feed, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records whose payload is bad, with the reason; good records are left out."""
    # A generator over [reason] minus NULLs keeps bad rows only; unlike a filter it
    # is not pushed below the parse projection, so each payload is parsed once.
    return (with_payload_checks(records, feed)
            .select("partition", "offset", F.col("_text").alias("value"),
                    F.explode(F.array_compact(F.array("reason"))).alias("reason"), *keep))


def decode_error_summary(records_by_feed: list[tuple[Feed, DataFrame]]) -> DataFrame:
    parts = [with_payload_checks(r, f).select(F.lit(f.topic).alias("topic"),
                                             utc_date("timestamp").alias("date"), "reason")
             for f, r in records_by_feed]
    rows = reduce(DataFrame.unionByName, parts)
    # Good rows form the NULL-reason groups; filtering on the aggregate keeps the
    # payload parses in one projection per record.
    agg = rows.groupBy("topic", "date", "reason").agg(F.count("reason").alias("rows"))
    return agg.filter(F.col("rows") > 0)


def schema_drift(spark: SparkSession, records_by_feed: list[tuple[Feed, DataFrame]]) -> DataFrame:
    """Undeclared payload keys per topic and arrival date; declared keys never seen."""
    drift, missing = [], []
    for feed, records in records_by_feed:
        text = payload_text("value")
        keys = (records.filter(is_single_object(text))
                .select(utc_date("timestamp").alias("date"),
                        F.explode(payload_keys(text)).alias("json_key")))
        declared = F.lit(feed.field_names)
        drift.append(keys.filter(~F.array_contains(declared, F.col("json_key")))
                     .groupBy("date", "json_key").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(feed.topic).alias("topic"), "date", "json_key", "rows"))
        seen = keys.filter(F.array_contains(declared, F.col("json_key"))) \
            .select("json_key").distinct()
        fields = spark.createDataFrame([(n,) for n in feed.field_names], "json_key string")
        missing.append(fields.join(seen, "json_key", "left_anti").select(
            F.lit(feed.topic).alias("topic"), F.lit(None).cast("string").alias("date"),
            "json_key", F.lit(0).cast("bigint").alias("rows")))
    return reduce(DataFrame.unionByName, drift + missing)


def duplicate_payloads(records_by_topic: dict[str, DataFrame]) -> DataFrame:
    """Payloads (exact bytes) found at two or more positions of a topic."""
    parts = []
    for topic, r in records_by_topic.items():
        pos = (r.filter(F.col("value").isNotNull() & (F.length("value") > 0))
               .select("value", "partition", "offset").distinct())
        parts.append(pos.groupBy("value").agg(
            F.count(F.lit(1)).alias("positions"), F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"))
            .filter(F.col("positions") >= 2)
            .select(F.lit(topic).alias("topic"), F.col("value").cast("string").alias("payload"),
                    "positions", "first_offset", "last_offset"))
    return reduce(DataFrame.unionByName, parts)


def offset_gaps(records_by_topic: dict[str, DataFrame], bucket_size: int = 1 << 20) -> DataFrame:
    """Runs of absent offsets between each partition's smallest and largest offset."""
    parts = []
    for topic, r in records_by_topic.items():
        offs = r.select("partition", "offset").distinct()
        # A topic partition can be very large; bucketing offsets keeps sorts bounded.
        prev = with_previous(offs, ["partition"], ["offset"],
                             F.floor(F.col("offset") / bucket_size), ["offset"])
        parts.append(prev.filter(F.col("offset") - F.col("prev_offset") > 1).select(
            F.lit(topic).alias("topic"), "partition",
            (F.col("prev_offset") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"),
            (F.col("offset") - F.col("prev_offset") - 1).alias("missing")))
    return reduce(DataFrame.unionByName, parts)


def partition_offset_ranges(records_by_topic: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for topic, r in records_by_topic.items():
        parts.append(r.groupBy("partition").agg(
            F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
            F.count_distinct("offset").alias("records"), F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
            F.min("timestamp").alias("first_arrival"), F.max("timestamp").alias("last_arrival"),
        ).select(F.lit(topic).alias("topic"), "*"))
    return reduce(DataFrame.unionByName, parts)


def key_skew(records_by_topic: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """The ``n`` heaviest keys per topic and their share of all its rows."""
    parts = []
    for topic, r in records_by_topic.items():
        per_key = r.groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
        total = per_key.agg(F.sum("rows").alias("total")).withColumn("topic", F.lit(topic))
        # orderBy + limit runs as a distributed top-n: each task keeps n rows.
        top = (per_key.filter(F.col("key").isNotNull()).orderBy(F.desc("rows"), "key").limit(n)
               .withColumn("topic", F.lit(topic))
               .withColumn("rank", F.row_number().over(
                   Window.partitionBy("topic").orderBy(F.desc("rows"), "key"))))
        # ``total`` is a single row per topic.
        parts.append(top.join(F.broadcast(total), "topic").select(
            "topic", F.col("rank").cast("int").alias("rank"),
            F.col("key").cast("string").alias("key"), "rows",
            (F.col("rows") / F.col("total")).alias("share")))
    return reduce(DataFrame.unionByName, parts)


def event_time_problems(listens_with_records: DataFrame) -> DataFrame:
    """Listen records whose event time is missing or implausible against arrival."""
    ts, et, arrived = F.col("ts"), F.col("event_time"), F.col("timestamp")
    problem = (F.when(ts.isNull(), "missing")
               .when(~ts.between(MIN_TS_MS, MAX_TS_MS), "out_of_range")
               .when(et < F.timestamp_seconds(F.lit(946684800)), "too_early")  # 2000-01-01 UTC
               .when(et > arrived + F.expr("INTERVAL 1 HOUR"), "future"))
    return listens_with_records.select(
        "partition", "offset", "ts", arrived.alias("arrived"), problem.alias("problem")) \
        .filter(F.col("problem").isNotNull())
