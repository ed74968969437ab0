"""Spark decoding of every record against the plain-Python statement of the rules."""

import math

import pyarrow.parquet as pq
import pytest

from eventlake.feeds import AUTH, LISTEN, LISTEN_DRAFT, PAGE_VIEW, STATUS_CHANGE
from eventlake.jobs.common import messages
from eventlake.operators.decode import decode
from tests.reference_decode import decode as reference

FEEDS = [(STATUS_CHANGE, "status_change_messages"), (PAGE_VIEW, "page_view_messages"),
         (AUTH, "auth_messages"), (LISTEN, "listen_messages"), (LISTEN_DRAFT, "listen_messages")]


def _same(a, b, kind):
    if a is None or b is None:
        return a is None and b is None
    if kind == "float":
        return math.isclose(a, b, rel_tol=1e-6)
    return a == b


@pytest.mark.parametrize("feed,table", FEEDS, ids=[f.name for f, _ in FEEDS])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_decode_matches_reference(spark, data_root, feed, table, folder):
    path = f"{data_root}/{folder}"
    src = pq.read_table(f"{path}/{table}.parquet", columns=["partition", "offset", "value"])
    want = {}
    for p, o, v in zip(*(src.column(c).to_pylist() for c in ("partition", "offset", "value"))):
        want.setdefault((p, o), []).append(reference(v, feed.fields))
    got = {}
    for r in decode(messages(spark, path, feed.topic), feed, keep=("partition", "offset")).collect():
        got.setdefault((r[0], r[1]), []).append(tuple(r)[2:])
    assert got.keys() == want.keys()
    kinds = [k for _, k in feed.fields]
    bad = []
    for key, rows in want.items():
        for w, g in zip(sorted(rows, key=repr), sorted(got[key], key=repr)):
            if not all(_same(x, y, k) for x, y, k in zip(g, w, kinds)):
                bad.append((key, [(n, x, y) for (n, _), x, y in zip(feed.fields, g, w)
                                  if not _same(x, y, kinds[feed.field_names.index(n)])]))
    assert not bad, bad[:5]
