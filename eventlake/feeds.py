"""Feed definitions: one per topic of the music-streaming service.

Each feed has a fixed, flat, fully nullable schema. Field names, order and integer
widths are part of each bronze table's schema: three feeds declare 32-bit ids, the
listen feed 64-bit ids, and an older draft of the listen feed uses floats.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "double": DoubleType(),
    "float": FloatType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
}


def struct(fields: list[tuple[str, str]]) -> StructType:
    """Build a nullable StructType from (name, SQL type name) pairs."""
    return StructType([StructField(n, _TYPES[t], True) for n, t in fields])


# Field lists of each feed, in declared order (name, type).
STATUS_CHANGE_FIELDS = [
    ("ts", "bigint"), ("sessionId", "int"), ("page", "string"), ("auth", "string"),
    ("method", "string"), ("status", "int"), ("level", "string"), ("itemInSession", "int"),
    ("city", "string"), ("zip", "string"), ("state", "string"), ("userAgent", "string"),
    ("lon", "double"), ("lat", "double"), ("userId", "int"), ("lastName", "string"),
    ("firstName", "string"), ("gender", "string"), ("registration", "bigint"),
]

# Page views declare exactly the same fields as status changes.
PAGE_VIEW_FIELDS = list(STATUS_CHANGE_FIELDS)

AUTH_FIELDS = [
    ("ts", "bigint"), ("sessionId", "int"), ("level", "string"), ("itemInSession", "int"),
    ("city", "string"), ("zip", "string"), ("state", "string"), ("userAgent", "string"),
    ("lon", "double"), ("lat", "double"), ("userId", "int"), ("lastName", "string"),
    ("firstName", "string"), ("gender", "string"), ("registration", "bigint"),
    ("success", "boolean"),
]

LISTEN_FIELDS = [
    ("ts", "bigint"), ("sessionId", "bigint"), ("level", "string"), ("itemInSession", "int"),
    ("city", "string"), ("zip", "string"), ("state", "string"), ("userAgent", "string"),
    ("lon", "double"), ("lat", "double"), ("userId", "bigint"), ("lastName", "string"),
    ("firstName", "string"), ("gender", "string"), ("registration", "bigint"),
    ("success", "boolean"), ("artist", "string"), ("song", "string"), ("duration", "double"),
    ("auth", "string"), ("page", "string"), ("method", "string"), ("status", "int"),
]

# Draft listen schema: 32-bit floats for measures, 64-bit ids and item counter.
LISTEN_DRAFT_FIELDS = [
    ("artist", "string"), ("song", "string"), ("duration", "float"), ("ts", "bigint"),
    ("sessionId", "bigint"), ("auth", "string"), ("level", "string"),
    ("itemInSession", "bigint"), ("city", "string"), ("zip", "string"), ("state", "string"),
    ("userAgent", "string"), ("lon", "float"), ("lat", "float"), ("userId", "bigint"),
    ("lastName", "string"), ("firstName", "string"), ("gender", "string"),
    ("registration", "bigint"),
]

# Columns appended to every bronze row.
TIME_FIELDS = [("event_time", "timestamp"), ("date", "string"), ("hour", "int")]


@dataclass(frozen=True)
class Feed:
    """One topic and how its payloads become bronze rows.

    ``folder`` is the bronze folder name under the lake's events root; it defaults
    to the topic name and can be overridden (``with_folder``).
    """

    name: str
    topic: str
    fields: tuple[tuple[str, str], ...]
    folder: str

    @property
    def schema(self) -> StructType:
        return struct(list(self.fields))

    @property
    def bronze_fields(self) -> list[tuple[str, str]]:
        return list(self.fields) + TIME_FIELDS

    @property
    def bronze_schema(self) -> StructType:
        return struct(self.bronze_fields)

    @property
    def field_names(self) -> list[str]:
        return [n for n, _ in self.fields]

    def with_folder(self, folder: str) -> "Feed":
        return Feed(self.name, self.topic, self.fields, folder)


def _feed(name: str, topic: str, fields: list[tuple[str, str]]) -> Feed:
    return Feed(name, topic, tuple(fields), topic)


STATUS_CHANGE = _feed("status_change", "status_change_events", STATUS_CHANGE_FIELDS)
PAGE_VIEW = _feed("page_view", "page_view_events", PAGE_VIEW_FIELDS)
AUTH = _feed("auth", "auth_events", AUTH_FIELDS)
LISTEN = _feed("listen", "listen_events", LISTEN_FIELDS)
LISTEN_DRAFT = _feed("listen_draft", "listen_events", LISTEN_DRAFT_FIELDS)

# The four live feeds, in the order they are started.
FEEDS: dict[str, Feed] = {f.topic: f for f in (STATUS_CHANGE, PAGE_VIEW, AUTH, LISTEN)}

# Table names of the message archives that carry each topic.
MESSAGE_TABLES = {
    "status_change_events": "status_change_messages",
    "page_view_events": "page_view_messages",
    "auth_events": "auth_messages",
    "listen_events": "listen_messages",
}
