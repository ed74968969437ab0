"""Listening graphs: co-listened songs, artist communities, song transition rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.operators.graph import co_occurrence, connected_components, pagerank
from eventlake.operators.sequence import with_previous


def _with_session_song(listens: DataFrame) -> DataFrame:
    return listens.filter(F.col("sessionId").isNotNull() & F.col("artist").isNotNull()
                          & F.col("song").isNotNull()).distinct()


def song_co_listen_pairs(listens: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` song pairs played in the most sessions together."""
    rows = _with_session_song(listens).select("sessionId", F.struct("artist", "song").alias("s"))
    pairs = co_occurrence(rows, "sessionId", "s")
    order = [F.desc("groups"), "item_a.artist", "item_a.song", "item_b.artist", "item_b.song"]
    # orderBy + limit runs as a distributed top-n.
    top = pairs.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), F.col("item_a.artist").alias("artist_a"),
        F.col("item_a.song").alias("song_a"), F.col("item_b.artist").alias("artist_b"),
        F.col("item_b.song").alias("song_b"), F.col("groups").alias("sessions"))


def artist_components(listens: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Artists grouped by sessions shared by at least ``min_sessions`` sessions."""
    rows = listens.filter(F.col("sessionId").isNotNull() & F.col("artist").isNotNull()) \
        .select("sessionId", "artist").distinct()
    links = co_occurrence(rows, "sessionId", "artist").filter(F.col("groups") >= min_sessions) \
        .select(F.col("item_a").alias("src"), F.col("item_b").alias("dst"))
    labels = connected_components(rows.select(F.col("artist").alias("v")).distinct(), links)
    size = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(size, "label").select(
        F.col("v").alias("artist"), F.col("label").alias("component"), "component_size")


def song_transition_rank(listens: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank of songs over within-session song-to-next-song moves."""
    rows = _with_session_song(listens).filter(F.col("itemInSession").isNotNull()) \
        .select("sessionId", "itemInSession", "event_time", F.struct("artist", "song").alias("s"))
    bucket = F.floor(F.col("itemInSession") / 256)
    prev = with_previous(rows, ["sessionId"], ["itemInSession", "event_time"], bucket, ["s"])
    moves = prev.filter(F.col("prev_s").isNotNull() & (F.col("prev_s") != F.col("s")))
    edges = moves.groupBy(F.col("prev_s").alias("src"), F.col("s").alias("dst")) \
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    ranks = pagerank(edges, damping, tol)
    return ranks.select(F.col("v.artist").alias("artist"), F.col("v.song").alias("song"),
                        F.col("rank").alias("score"))
