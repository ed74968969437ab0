"""From topic records to bronze rows.

The bronze chain is: payload bytes -> text -> typed record -> flat columns ->
event-time columns. It is a single projection over the records: Catalyst collapses
the steps so each payload is parsed once, and it works unchanged on batch and
streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.feeds import Feed
from eventlake.functions import (
    decode_payload,
    event_time_from_ms,
    payload_text,
    utc_date,
    utc_hour,
)

_EVENT = "_event"


def to_text(records: DataFrame) -> DataFrame:
    """Payload text only: the value bytes as UTF-8 in column ``json_str``."""
    return records.select(payload_text("value").alias("json_str"))


def decode(records: DataFrame, feed: Feed, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record with the feed's fields as flat typed columns.

    Columns named in ``keep`` (record columns such as partition, offset,
    timestamp) are carried in front of the decoded fields.
    """
    parsed = decode_payload(payload_text("value"), feed.schema).alias(_EVENT)
    return records.select(*keep, parsed).select(*keep, *[f"{_EVENT}.{n}" for n in feed.field_names])


def time_columns(ts: Column | str = "ts") -> dict[str, Column]:
    """event_time, date and hour derived from a millisecond ``ts``."""
    event_time = event_time_from_ms(ts)
    return {"event_time": event_time, "date": utc_date(event_time), "hour": utc_hour(event_time)}


def with_event_time(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Append event_time, date and hour to decoded rows."""
    return df.withColumns(time_columns(ts))


def to_bronze(records: DataFrame, feed: Feed, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode records and add event-time columns: the bronze row of each record."""
    return with_event_time(decode(records, feed, keep))


def cluster_by_hour(df: DataFrame, salt_buckets: int = 1, partitions: int | None = None) -> DataFrame:
    """Hash-cluster rows by (date, hour) so each hour is written by one task.

    With ``salt_buckets`` > 1 each hour is spread over that many tasks instead,
    bounding a task when one hour holds most of a batch; the salt is a hash of the
    row, so a replayed batch lands the same way. ``partitions`` fixes the number
    of writing tasks: useful when replaying a backlog that spans many hours, where
    adaptive coalescing would otherwise merge small hours into a few tasks that
    write their folders one after another. Left unset, adaptive execution sizes
    the shuffle (right for live batches of one or two hours).
    """
    keys = [F.col("date"), F.col("hour")]
    if salt_buckets > 1:
        keys.append(F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets)))
    return df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
