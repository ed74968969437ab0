"""Erasing users from bronze tables that streams go on writing to.

Hours that hold rows of these users are written again without them, and a new version of the
table takes the new hours (see ``versions``). A run that dies before that leaves the old
version in use. What the new version replaces still holds the rows: ``superseded`` names it
for deletion, also after a run that died in between. Streaming readers that start from the
beginning afterwards need Spark's ``ignoreMissingFiles``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.feeds import Feed
from eventlake.operators.maintenance import null_safe_match
from eventlake.session import staged
from eventlake.storage import list_names
from eventlake.streaming.versions import (
    HOUR,
    Version,
    hour_folder,
    landed_files,
    publish,
    read_current,
    write_hours,
)


@dataclass(frozen=True)
class LiveTable:
    """A bronze table: its feed, the folder its stream writes and the folder of its versions."""

    feed: Feed
    path: str
    versions: str


def erasable_sessions(tables: list[DataFrame], users: DataFrame) -> DataFrame:
    """Sessions whose rows, over all ``tables``, name only users to erase."""
    named = reduce(DataFrame.union, [
        t.select(F.col("sessionId").cast("long").alias("sessionId"), F.col("userId").cast("long").alias("userId"))
        for t in tables]).where("sessionId is not null and userId is not null").distinct()
    known = users.withColumn("known", F.lit(True))
    return named.join(known, "userId", "left").groupBy("sessionId").agg(
        F.every(F.coalesce("known", F.lit(False))).alias("all")).where("all").select("sessionId")


def mark_erased(rows: DataFrame, users: DataFrame, sessions: DataFrame) -> DataFrame:
    """``rows`` with ``_erased``: the user is one of ``users``, or unnamed in one of ``sessions``."""
    by_user = users.select(F.col("userId").alias("_user"), F.lit(True).alias("_by_user"))
    by_session = sessions.select(F.col("sessionId").alias("_session"), F.lit(True).alias("_by_session"))
    erased = F.when(F.col("userId").isNull(), F.col("_by_session")).otherwise(F.col("_by_user"))
    return rows.join(by_user, F.col("userId") == F.col("_user"), "left") \
        .join(by_session, F.col("userId").isNull() & (F.col("sessionId") == F.col("_session")), "left") \
        .withColumn("_erased", F.coalesce(erased, F.lit(False))) \
        .drop("_user", "_by_user", "_session", "_by_session")


def erase_users(spark: SparkSession, tables: list[LiveTable], users: DataFrame) -> DataFrame:
    """Erase ``users`` (userId) from all tables; returns kept and erased rows per topic and date.

    Rows without a user go as well if their session's other rows, in any table, name only
    users to erase. Hours without such rows are not rewritten, and a table without any gets
    no new version.
    """
    users = staged(users.select(F.col("userId").cast("long").alias("userId")).where("userId is not null")
                   .distinct(), "users")
    sessions = staged(erasable_sessions([read_current(spark, t.feed.bronze_schema, t.path, t.versions)
                                         for t in tables], users), "sessions")
    accounts = []
    for table in tables:
        schema = table.feed.bronze_schema
        version = Version(spark, table.versions)
        rows = mark_erased(read_current(spark, schema, table.path, table.versions, with_files=True),
                           users, sessions)
        counts = staged(rows.groupBy(*HOUR).agg(
            F.count_if(~F.col("_erased")).alias("kept"), F.count_if("_erased").alias("erased")), "counts")
        accounts.append(counts.groupBy("date").agg(F.sum("kept").alias("kept"), F.sum("erased").alias("erased"))
                        .select(F.lit(table.feed.topic).alias("topic"), "date", "kept", "erased"))
        touched = counts.where("erased > 0").select(*HOUR)
        folders = {hour_folder(*r) for r in touched.collect()}  # one short text per hour
        if not folders:
            continue
        stay = rows.where(~F.col("_erased")).drop("_erased")
        stay = stay.join(touched, null_safe_match(stay, touched, HOUR), "left_semi")
        write_hours(stay, version.data)
        files = [f for f in landed_files(spark, schema, table.path, version.merged)
                 if f.rsplit("/", 1)[0].endswith(tuple(folders))]
        publish(spark, version, touched, version.merged | set(files))
    return reduce(DataFrame.unionByName, accounts)


def superseded(spark: SparkSession, table: LiveTable) -> list[str]:
    """Files of the stream and hours of old versions that the latest version replaces."""
    version = Version(spark, table.versions)
    used = {r[0] for r in version.hours.select("folder").collect()}
    data = f"{table.versions}/data"
    folders = [f"{data}/{v}/{d}/{h}" for v in list_names(spark, data)
               for d in list_names(spark, f"{data}/{v}") if d.startswith("date=")
               for h in list_names(spark, f"{data}/{v}/{d}")]
    return sorted(version.merged) + [f for f in folders if f not in used]
