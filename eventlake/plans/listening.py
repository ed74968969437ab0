"""Listening reports over the (deduplicated) listen bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions import iso_weekday

# Relative standard error of the distinct-count sketches (log2 of HLL buckets).
HLL_LG_K = 14
# Frequent-items sketch size for heavy hitters: error about 3.5 / size of the rows.
TOP_K_TRACKED = 16384


def dated(listens: DataFrame) -> DataFrame:
    """Listen rows that carry an event date."""
    return listens.filter(F.col("date").isNotNull())


def songs(listens: DataFrame) -> DataFrame:
    """Dated listen rows with both artist and song."""
    return dated(listens).filter(F.col("artist").isNotNull() & F.col("song").isNotNull())


def top_songs_daily(listens: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most played songs of each date, ties by artist then song."""
    per_song = songs(listens).groupBy("date", "artist", "song").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("userId").alias("users"))
    w = Window.partitionBy("date").orderBy(F.desc("plays"), "artist", "song")
    return (per_song.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("date", "rank", "artist", "song", "plays", "users"))


def approx_top_songs(listens: DataFrame, n: int = 100) -> DataFrame:
    """Heaviest-played songs from a bounded frequent-items sketch.

    Each task keeps a fixed-size sketch of its songs; sketches merge in the final
    aggregate, so memory does not grow with the number of rows or songs.
    """
    # The sketch takes scalar items: a JSON array of the two texts is an exact key.
    key = F.to_json(F.array("artist", "song"))
    top = songs(listens).select(key.alias("song_key")).agg(
        F.expr(f"approx_top_k(song_key, {n}, {TOP_K_TRACKED})").alias("top"))
    item = F.from_json(F.col("t.item"), "array<string>")
    return (top.select(F.explode("top").alias("t"))
            .select(item[0].alias("artist"), item[1].alias("song"),
                    F.col("t.count").cast("bigint").alias("plays_estimate")))


def approx_distinct_songs(listens: DataFrame) -> DataFrame:
    """Distinct (artist, song) per date estimated with an HLL sketch."""
    key = F.xxhash64("artist", "song")
    return (songs(listens).groupBy("date")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, HLL_LG_K)).alias("songs_estimate")))


def top_artists_by_state(listens: DataFrame, n: int = 5) -> DataFrame:
    rows = dated(listens).filter(F.col("artist").isNotNull() & F.col("state").isNotNull())
    per = rows.groupBy("state", "artist").agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("state").orderBy(F.desc("plays"), "artist")
    return (per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("state", "rank", "artist", "plays"))


def listening_time_per_user_day(listens: DataFrame) -> DataFrame:
    rows = dated(listens).filter(F.col("userId").isNotNull())
    return rows.groupBy("userId", "date").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("duration").alias("seconds"),
        F.count_distinct(F.when(F.col("artist").isNotNull() & F.col("song").isNotNull(),
                                F.struct("artist", "song"))).alias("distinct_songs"),
        F.count(F.when(F.col("level") == "paid", 1)).alias("paid_plays"),
    )


def song_play_counts(listens: DataFrame) -> DataFrame:
    return songs(listens).groupBy("artist", "song").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("userId").alias("users"),
        F.sum("duration").alias("seconds"),
        F.min("event_time").alias("first_played"),
        F.max("event_time").alias("last_played"),
    )


def paid_free_listen_share(listens: DataFrame) -> DataFrame:
    per = dated(listens).groupBy("date", "level").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("duration").alias("seconds"))
    day = Window.partitionBy("date")
    return per.withColumn("share", F.col("plays") / F.sum("plays").over(day)) \
        .select("date", "level", "plays", "seconds", "share")


def listen_heatmap(listens: DataFrame) -> DataFrame:
    rows = dated(listens).withColumn("weekday", iso_weekday("event_time"))
    return rows.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("userId").alias("users"))


def geo_listen_grid(listens: DataFrame) -> DataFrame:
    rows = listens.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return (rows.groupBy(F.floor("lat").cast("int").alias("lat_cell"),
                         F.floor("lon").cast("int").alias("lon_cell"))
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("userId").alias("users"),
                 F.count_distinct("city").alias("cities")))


def artist_duration_percentiles(listens: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile track length per artist over distinct tracks.

    ``percentile_approx`` with this accuracy has a rank error below 1/accuracy of
    the group, so groups under 100 tracks are exact.
    """
    tracks = (listens.filter(F.col("artist").isNotNull() & F.col("song").isNotNull()
                             & (F.col("duration") > 0))
              .select("artist", "song", "duration").distinct())
    return tracks.groupBy("artist").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.percentile_approx("duration", [0.5, 0.9], accuracy).alias("q"),
    ).select("artist", "tracks", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
