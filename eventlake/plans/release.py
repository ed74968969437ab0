"""Plays that can be given to partners: no names or ids, and places blurred until groups are large."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.session import staged

DIGITS = 5
FIELDS = ["listener", "date", "gender", "area", "level", "artist", "song", "duration"]


def _areas(users: DataFrame, least: int) -> DataFrame:
    """For each gender and zip code the longest prefix released, and its length; none if withheld.

    Plays of one gender and zip code always share their group, so it is enough to look at
    the users of each, not at plays.
    """
    found, left = [], users
    for n in range(DIGITS, -1, -1):
        area = F.substring("place", 1, n) if n else F.lit("")
        left = left.withColumn("area", area)
        large = left.groupBy("sex", "area").agg(F.count_distinct("userId").alias("n")).where(F.col("n") >= least)
        large = large.select(F.col("sex").alias("s"), F.col("area").alias("a"))
        same = F.col("sex").eqNullSafe(F.col("s")) & (F.col("area") == F.col("a"))
        found.append(left.join(large, same, "left_semi").select("sex", "place", "area", F.lit(n).alias("digits")).distinct())
        left = staged(left.join(large, same, "left_anti"), "unreleased")
    return reduce(DataFrame.union, found)


def shareable_listens(listens: DataFrame, key: str, least: int = 5) -> tuple[DataFrame, DataFrame]:
    """The released plays, and how many were released per number of zip digits (NULL: withheld).

    ``listens`` are distinct plays. A play is released with the longest prefix of its zip
    code for which the plays of this gender still unreleased have ``least`` users. The text in
    ``listener`` is the same for a user in every release with the same ``key``. Whoever has
    the key can recompute it, so keep the key, and Spark's logs of this job, secret.
    """
    plays = listens.where("userId is not null and date is not null and artist is not null and song is not null") \
        .withColumns({"sex": F.col("gender"), "place": F.substring(F.coalesce("zip", F.lit("")), 1, DIGITS)})
    areas = staged(_areas(staged(plays.select("sex", "place", "userId").distinct(), "places"), least), "areas")
    areas = areas.select(F.col("sex").alias("s"), F.col("place").alias("p"), "area", "digits")
    placed = plays.join(areas, F.col("sex").eqNullSafe(F.col("s")) & (F.col("place") == F.col("p")), "left")
    released = placed.where("digits is not null").withColumn("listener", _keyed_hash(F.col("userId"), key))
    return released.select(*FIELDS), placed.groupBy("digits").agg(F.count("*").alias("plays"))


def _keyed_hash(value: Column, key: str) -> Column:
    inner = F.sha2(F.concat(F.lit(key), F.lit(":"), value.cast("string")), 256)
    return F.sha2(F.concat(F.lit(key), F.lit(":"), inner), 256)
