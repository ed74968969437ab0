"""Column expressions shared by every job: payload decoding and UTC time parts."""

from eventlake.functions.payload import (
    JSON_OPTIONS,
    decode_payload,
    is_single_object,
    payload_keys,
    payload_text,
    raw_fields,
)
from eventlake.functions.timeparts import (
    MAX_TS_MS,
    MIN_TS_MS,
    event_time_from_ms,
    floor_time,
    iso_weekday,
    iso_weekday_of_date,
    utc_date,
    utc_hour,
    week_start,
)

__all__ = [
    "JSON_OPTIONS", "decode_payload", "is_single_object", "payload_keys",
    "raw_fields", "MAX_TS_MS", "MIN_TS_MS", "event_time_from_ms", "floor_time", "iso_weekday", "iso_weekday_of_date", "utc_date",
    "utc_hour", "week_start",
]
