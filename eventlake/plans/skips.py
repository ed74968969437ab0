"""Which songs listeners cut short."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.sequence import with_previous

HOUR_MS = 3_600_000

# The same rates in DuckDB, over the view ``listen_distinct`` of decoded listens.
SONG_SKIP_RATES_SQL = """
WITH plays AS (
    SELECT sessionId, ts, artist, song, duration FROM listen_distinct
    WHERE sessionId IS NOT NULL AND event_time IS NOT NULL AND artist IS NOT NULL
      AND song IS NOT NULL AND duration IS NOT NULL),
starts AS (
    SELECT sessionId, ts, (lead(ts) OVER (PARTITION BY sessionId ORDER BY ts) - ts) / 1000.0 AS gap
    FROM (SELECT DISTINCT sessionId, ts FROM plays))
SELECT artist, song, count(*) AS plays, count(gap) AS judged, count(*) FILTER (gap < duration) AS skips,
       CASE WHEN count(gap) > 0 THEN count(*) FILTER (gap < duration) / count(gap) END AS skip_rate,
       coalesce(sum(least(gap, duration)) FILTER (gap IS NOT NULL), 0) AS seconds_heard
FROM plays JOIN starts USING (sessionId, ts) GROUP BY ALL
"""


def song_skip_rates(listens: DataFrame) -> DataFrame:
    """Per song: plays, those judged, skips, their share, and the seconds heard in judged plays.

    ``listens`` are distinct plays. A play is skipped if the session's next song starts
    before its duration is over. The last play of a session is not judged; a song without
    judged plays has no rate and 0 seconds.
    """
    plays = listens.select("sessionId", "ts", "event_time", "artist", "song", "duration").dropna().drop("event_time")
    # The next later start in a session is the previous one in falling order.
    starts = plays.select("sessionId", (-F.col("ts")).alias("t")).distinct()
    gaps = with_previous(starts, ["sessionId"], ["t"], F.floor(F.col("t") / HOUR_MS), ["t"]).select(
        "sessionId", (-F.col("t")).alias("ts"), ((F.col("t") - F.col("prev_t")) / 1000).alias("gap"))
    skipped = F.count(F.when(F.col("gap") < F.col("duration"), 1))
    heard = F.when(F.col("gap").isNotNull(), F.least("gap", "duration"))
    return plays.join(gaps, ["sessionId", "ts"]).groupBy("artist", "song").agg(
        F.count("*").alias("plays"), F.count("gap").alias("judged"), skipped.alias("skips"),
        F.try_divide(skipped, F.count("gap")).alias("skip_rate"),
        F.coalesce(F.sum(heard), F.lit(0.0)).alias("seconds_heard"))
