"""How many songs play at the same moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.operators.sequence import with_previous

HOUR = 3600
LONGEST = 86400


def play_spans(listens: DataFrame) -> DataFrame:
    """Start and end second of every play: its duration, or until the session's next play."""
    plays = listens.where(f"event_time is not null and duration > 0 and duration <= {LONGEST}").distinct() \
        .select("sessionId", F.unix_seconds("event_time").alias("start"), "duration")
    # The next later start in a session is the previous one in falling order.
    starts = plays.where("sessionId is not null").select("sessionId", (-F.col("start")).alias("t")).distinct()
    following = with_previous(starts, ["sessionId"], ["t"], F.floor(F.col("t") / HOUR), ["t"]).select(
        "sessionId", (-F.col("t")).alias("start"), (-F.col("prev_t")).alias("next"))
    return plays.join(following, ["sessionId", "start"], "left").select(
        "start", F.least(F.col("start") + F.ceil("duration"), "next").alias("end"))


def peak_concurrent_plays(listens: DataFrame) -> DataFrame:
    """Per UTC hour the largest number of plays running in one second, and the first such second.

    A play is cut at full hours, so every hour is counted on its own. Starts and ends are
    added up per second first: an hour has at most 3,601 of them however many plays it has.
    """
    hours = F.sequence(F.floor(F.col("start") / HOUR), F.floor((F.col("end") - 1) / HOUR))
    parts = play_spans(listens).select("start", "end", F.explode(hours).alias("hour"))
    begin, end = F.greatest("start", F.col("hour") * HOUR), F.least("end", (F.col("hour") + 1) * HOUR)
    changes = parts.select("hour", F.explode(F.array(
        F.struct(begin.alias("second"), F.lit(1).alias("change")),
        F.struct(end.alias("second"), F.lit(-1).alias("change")))).alias("c")) \
        .groupBy("hour", "c.second").agg(F.sum("c.change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    return changes.withColumn("plays", running).groupBy("hour").agg(
        F.max(F.struct("plays", (-F.col("second")).alias("before"))).alias("top")).select(
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"), F.col("top.plays").alias("peak"),
        F.timestamp_seconds(-F.col("top.before")).alias("peak_time"))
