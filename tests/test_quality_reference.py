"""Bad-payload and drift reports against a plain-Python statement of the rules."""

import collections
import datetime as dt

import pandas as pd
import pyarrow.parquet as pq
import pytest

from eventlake.feeds import FEEDS, LISTEN, MESSAGE_TABLES
from eventlake.jobs import quality
from tests.compare import assert_same
from tests.reference_decode import all_keys, bad_reason


def records(path, topic):
    return pq.read_table(f"{path}/{MESSAGE_TABLES[topic]}.parquet").to_pylist()


def day(ts):
    return ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%d")


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quarantine(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    want = []
    for r in records(path, LISTEN.topic):
        reason = bad_reason(r["value"], LISTEN.fields)
        if reason:
            text = None if r["value"] is None else r["value"].decode("utf-8", errors="replace")
            want.append((r["partition"], r["offset"], text, reason))
    expected = pd.DataFrame(want, columns=["partition", "offset", "value", "reason"])
    assert_same(quality.malformed_payload_quarantine(spark, path), expected)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_decode_error_summary(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    counts = collections.Counter()
    for topic, feed in FEEDS.items():
        for r in records(path, topic):
            reason = bad_reason(r["value"], feed.fields)
            if reason:
                counts[(topic, day(r["timestamp"]), reason)] += 1
    expected = pd.DataFrame([(*k, v) for k, v in counts.items()],
                            columns=["topic", "date", "reason", "rows"])
    assert_same(quality.decode_error_summary(spark, path), expected)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_schema_drift(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = []
    for topic, feed in FEEDS.items():
        counts, seen = collections.Counter(), set()
        for r in records(path, topic):
            keys = None if r["value"] is None else all_keys(r["value"].decode("utf-8", "replace"))
            if keys is None:
                continue
            seen |= keys
            for k in keys - set(feed.field_names):
                counts[(day(r["timestamp"]), k)] += 1
        rows += [(topic, d, k, n) for (d, k), n in counts.items()]
        rows += [(topic, None, k, 0) for k in feed.field_names if k not in seen]
    expected = pd.DataFrame(rows, columns=["topic", "date", "json_key", "rows"])
    assert_same(quality.schema_drift_report(spark, path), expected)
