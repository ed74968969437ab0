"""One summary table for every combination of dashboard filters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTERS = ["date", "state", "gender", "level"]

# The same table in DuckDB, over the view ``listen_distinct`` of decoded listens.
LISTENING_CUBE_SQL = f"""
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in FILTERS)}) AS grouped_by,
       {", ".join(FILTERS)}, count(*) AS plays, count(DISTINCT userId) AS listeners,
       count(DISTINCT CASE WHEN artist IS NOT NULL AND song IS NOT NULL THEN (artist, song) END) AS songs,
       coalesce(sum(duration), 0) AS seconds
FROM listen_distinct WHERE event_time IS NOT NULL GROUP BY CUBE ({", ".join(FILTERS)})
"""


def listening_report_cube(listens: DataFrame) -> DataFrame:
    """Plays, listeners, songs and seconds for each choice of date, state, gender and level.

    ``listens`` are distinct plays. ``grouped_by`` names the chosen columns; the others are
    NULL. Plays, users and songs are each reduced to one row per finest group before they
    are spread over the 16 choices, so the spreading works on far fewer rows than plays.
    """
    plays = listens.where(F.col("event_time").isNotNull())
    zero = F.lit(0).cast("bigint")
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in FILTERS]).alias("grouped_by")

    def cube(rows: DataFrame, **measures) -> DataFrame:
        found = {"plays": zero, "listeners": zero, "songs": zero, "seconds": F.lit(0.0)} | measures
        return rows.cube(*FILTERS).agg(names, *[F.coalesce(v, F.lit(0)).alias(k) for k, v in found.items()]) \
            .select("grouped_by", *FILTERS, *found)

    sums = plays.groupBy(*FILTERS).agg(F.count("*").alias("n"), F.sum("duration").alias("s"))
    users = plays.where("userId is not null").select(*FILTERS, "userId").distinct()
    songs = plays.where("artist is not null and song is not null").select(*FILTERS, "artist", "song").distinct()
    parts = [cube(sums, plays=F.sum("n"), seconds=F.sum("s")),
             cube(users, listeners=F.count_distinct("userId")),
             cube(songs, songs=F.count_distinct("artist", "song"))]
    return reduce(DataFrame.unionByName, parts).groupBy("grouped_by", *FILTERS).agg(
        *[F.sum(c).alias(c) for c in ("plays", "listeners", "songs", "seconds")])
