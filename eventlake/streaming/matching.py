"""Sign-ins matched with the first song played after them, as a join of two streams.

The join keeps a sign-in in its checkpointed state until no play within the limit can still
arrive, and then emits it without one if none came. When a bounded replay ends, sign-ins that
still wait are read from the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.streaming.windows import watermarked


def match_plays(signins: DataFrame, plays: DataFrame, limit: str) -> DataFrame:
    """Every successful sign-in with each play of its session within ``limit``, or with NULL.

    Takes auth and listen rows, both streams or both tables. Only streams keep a watermark.
    """
    left = signins.where("success and sessionId is not null and event_time is not null").select(
        F.col("sessionId").cast("long").alias("sessionId"), F.col("event_time").alias("signed_in_at"))
    right = plays.where("sessionId is not null and event_time is not null").select(
        F.col("sessionId").alias("play_session"), F.col("event_time").alias("played_at"))
    if signins.isStreaming:
        left, right = watermarked(left, "signed_in_at"), watermarked(right, "played_at")
    return left.join(right, F.expr(
        f"sessionId = play_session and played_at between signed_in_at and signed_in_at + interval {limit}"),
        "left_outer").select("sessionId", "signed_in_at", "played_at")


def unmatched_from_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The sign-ins that the join still holds, without their plays."""
    state = spark.read.format("statestore").option("joinSide", "left").load(checkpoint)
    return state.select("value.sessionId", "value.signed_in_at",
                        F.lit(None).cast("timestamp").alias("played_at"))


def first_plays(pairs: DataFrame) -> DataFrame:
    """One row per sign-in: its first play and the seconds until then, NULL if there is none."""
    return pairs.groupBy("sessionId", "signed_in_at").agg(F.min("played_at").alias("first_play_at")) \
        .withColumn("wait_seconds", F.unix_seconds("first_play_at") - F.unix_seconds("signed_in_at"))
