"""UTC time parts computed from epoch values.

Every expression here is plain arithmetic on epoch seconds or days, so results do
not depend on the session or host time zone and stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Millisecond range of years 1 to 9999; outside it an event time is treated as absent
# rather than letting timestamp conversion fail and block a stream on every retry.
MIN_TS_MS = -62135596800000
MAX_TS_MS = 253402300799999


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def event_time_from_ms(ts_ms: Column | str) -> Column:
    """Timestamp of whole seconds ``ts div 1000`` (truncated toward zero).

    NULL when ``ts`` is NULL or outside years 1 to 9999.
    """
    ts = _c(ts_ms)
    whole = ts - ts % 1000  # remainder keeps the dividend's sign: truncation toward zero
    return F.when(ts.between(MIN_TS_MS, MAX_TS_MS), F.timestamp_millis(whole))


def _unix_day(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / 86400).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp as 'yyyy-MM-dd' text."""
    return F.date_from_unix_date(_unix_day(_c(ts))).cast("string")


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day (0-23) of a timestamp."""
    return F.floor(F.pmod(F.unix_seconds(_c(ts)), F.lit(86400)) / 3600).cast("int")


def iso_weekday(ts: Column | str) -> Column:
    """UTC day of week, 1 = Monday ... 7 = Sunday."""
    # 1970-01-01 was a Thursday (ISO weekday 4).
    return (F.pmod(_unix_day(_c(ts)) + 3, F.lit(7)) + 1).cast("int")


def iso_weekday_of_date(date_text: Column | str) -> Column:
    """Day of week (1 = Monday ... 7 = Sunday) of a 'yyyy-MM-dd' date label."""
    day = F.unix_date(F.to_date(_c(date_text), "yyyy-MM-dd"))
    return (F.pmod(day + 3, F.lit(7)) + 1).cast("int")


def week_start(ts: Column | str) -> Column:
    """Monday (UTC) of the week holding a timestamp, as a date."""
    day = _unix_day(_c(ts))
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long UTC interval (aligned to the epoch) holding ts."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_c(ts)) / step) * step)
