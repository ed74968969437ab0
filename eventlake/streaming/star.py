"""The reporting model: plays with tables of songs, places and users around them.

Songs and places get ids from a hash of their text. An id once given stays with its row: new
rows are added beside the old ones, and one whose hash is taken by another gets the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.maintenance import append_distinct, null_safe_match
from eventlake.session import staged
from eventlake.storage import list_names
from eventlake.streaming.restated import row_key

SONG = ["artist", "song"]
PLACE = ["city", "state", "zip"]
MEASURES = ["event_time", "userId", "sessionId", "itemInSession", "level", "duration"]
PLAY_SCHEMA = ("event_time timestamp, userId bigint, sessionId bigint, itemInSession int, level string, "
               "duration double, song_id bigint, place_id bigint, play_key string, date string, hour int")


class BrokenModel(RuntimeError):
    """An id in the plays does not have exactly one row in its table."""


def _hash(columns: list[str], attempt: int) -> F.Column:
    # A hash passes over NULLs, so which columns are NULL is hashed too.
    return F.xxhash64(F.lit(attempt), *columns, *(F.isnull(c) for c in columns))


def add_members(spark: SparkSession, rows: DataFrame, columns: list[str], id_column: str, path: str) -> DataFrame:
    """Add the distinct ``columns`` of ``rows`` that the table at ``path`` lacks; returns the table."""
    schema = rows.select(F.lit(0).cast("long").alias(id_column), *columns).schema
    new, attempt, old = staged(rows.select(*columns).distinct(), "new"), 0, None
    while True:
        if list_names(spark, path):
            old = spark.read.schema(schema).parquet(path)
            # Staged, since one plan must not read the table before and after it grows.
            new = staged(new.join(old, null_safe_match(new, old, columns), "left_anti"), "new")
            if new.isEmpty():
                return old
        proposed = new.withColumn(id_column, _hash(columns, attempt))
        if old is not None:
            proposed = proposed.join(old.select(id_column), id_column, "left_anti")
        # Of rows with the same hash the smallest takes it; the others get another hash.
        first = proposed.groupBy(id_column).agg(F.min(F.struct(*columns)).alias("m")).select(id_column, "m.*")
        staged(first, "members").write.mode("append").parquet(path)
        attempt += 1


def add_plays(spark: SparkSession, listens: DataFrame, path: str) -> None:
    """Add bronze listens to the model; only the dates they belong to are read and written."""
    plays = listens.where("event_time is not null and artist is not null and song is not null")
    plays = staged(plays.withColumn("play_key", row_key(plays)).dropDuplicates(["play_key"]), "plays")
    songs = add_members(spark, plays, SONG, "song_id", f"{path}/songs")
    places = add_members(spark, plays, PLACE, "place_id", f"{path}/places")
    rows = plays.join(songs, SONG).join(places, null_safe_match(plays, places, PLACE)).select(
        *(plays[c] for c in MEASURES), "song_id", "place_id", "play_key", "date", "hour")
    append_distinct(spark, rows, f"{path}/plays", PLAY_SCHEMA)


def read_model(spark: SparkSession, path: str, users: DataFrame) -> DataFrame:
    """Every play with its song and place, after a check that all ids lead to one row."""
    plays = spark.read.schema(PLAY_SCHEMA).parquet(f"{path}/plays")
    songs = spark.read.parquet(f"{path}/songs")
    places = spark.read.parquet(f"{path}/places")
    for table, key in ((songs, "song_id"), (places, "place_id"), (users, "userId")):
        used = plays.select(key).where(F.col(key).isNotNull()).distinct()
        found = table.groupBy(key).agg(F.count("*").alias("n"))
        wrong = used.join(found, key, "left").where("n is null or n <> 1").count()
        if wrong:
            raise BrokenModel(f"{wrong} values of {key} do not have exactly one row")
    return plays.join(songs, "song_id").join(places, "place_id").select(
        *MEASURES, "song_id", *SONG, "place_id", *PLACE)
