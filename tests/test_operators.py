"""Ordered, graph and report operators against brute-force Python versions."""

import datetime as dt
import random

from eventlake.operators.graph import connected_components, pagerank
from eventlake.plans.activity import login_burst_detection

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_connected_components(spark):
    edges = [("a", "b"), ("b", "c"), ("x", "y"), ("e", "d")]
    verts = spark.createDataFrame([(v,) for v in "abcdexyz"], "v string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r.v: r.label for r in connected_components(verts, e).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "x": "x", "y": "x", "z": "z"}


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("c", "d", 3.0)]
    got = {r.v: r.rank for r in pagerank(spark.createDataFrame(
        edges, "src string, dst string, weight double"), tol=1e-12).collect()}
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    out = {n: sum(w for s, _, w in edges if s == n) for n in nodes}
    r = {n: 1 / len(nodes) for n in nodes}
    for _ in range(500):
        dang = sum(r[n] for n in nodes if out[n] == 0)
        r = {n: 0.15 / len(nodes) + 0.85 * (dang / len(nodes) + sum(
            r[s] * w / out[s] for s, d, w in edges if d == n)) for n in nodes}
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[n] - r[n]) < 1e-8 for n in nodes)


def test_login_burst_window(spark):
    def row(session, sec, ok=False):
        return (session, 7, ok, T0 + dt.timedelta(seconds=sec))
    rows = [row(1, s) for s in (0, 100, 200, 300, 600)] + [row(2, s) for s in (0, 100, 200, 300, 601)]
    rows += [row(3, s) for s in range(0, 3000, 60)] + [row(1, 50, True)]
    df = spark.createDataFrame(rows, "sessionId int, userId int, success boolean, event_time timestamp")
    got = {r.sessionId: (r.failures, r.max_in_window) for r in login_burst_detection(df).collect()}
    assert got == {1: (5, 5), 3: (50, 11)}


def test_co_occurrence_blocks_equal_plain_pairs(spark):
    from collections import Counter
    from itertools import combinations

    from eventlake.operators.graph import co_occurrence

    rnd = random.Random(5)
    rows = [(g, f"i{rnd.randint(0, 40)}") for g in range(6) for _ in range(rnd.randint(0, 60))]
    rows += [(99, f"i{i}") for i in range(37)]  # one large group
    df = spark.createDataFrame(rows, "g int, it string")
    want = Counter()
    for g in {g for g, _ in rows}:
        for a, b in combinations(sorted({i for h, i in rows if h == g}), 2):
            want[(a, b)] += 1
    for limit in (4, 7, 1000):
        got = {(r.item_a, r.item_b): r.groups for r in co_occurrence(df, "g", "it", limit).collect()}
        assert got == dict(want), limit
