"""Graph jobs against brute-force Python over Python-decoded listen rows."""

import itertools
from collections import Counter, defaultdict

import pytest

from eventlake.feeds import LISTEN
from eventlake.jobs import models
from tests.test_reports_reference import bronze_frame


@pytest.fixture(scope="module")
def listens(data_root):
    df = bronze_frame(f"{data_root}/odd", LISTEN, "listen_messages")
    cols = [f.name for f in LISTEN.bronze_schema.fields]
    return df[cols].drop_duplicates()




def test_song_co_listen_pairs(spark, data_root, listens):
    rows = listens.dropna(subset=["sessionId", "artist", "song"])
    sets = defaultdict(set)
    for s, a, t in zip(rows.sessionId, rows.artist, rows.song):
        sets[int(s)].add((a, t))
    pairs = Counter()
    for songs in sets.values():
        for x, y in itertools.combinations(sorted(songs), 2):
            pairs[(x, y)] += 1
    want = sorted(pairs.items(), key=lambda kv: (-kv[1], kv[0][0][0], kv[0][0][1],
                                                  kv[0][1][0], kv[0][1][1]))[:1000]
    got = models.song_co_listen_pairs(spark, f"{data_root}/odd").orderBy("rank").collect()
    assert [(r.rank, ((r.artist_a, r.song_a), (r.artist_b, r.song_b)), r.sessions) for r in got] \
        == [(i + 1, k, c) for i, (k, c) in enumerate(want)]


def test_artist_components(spark, data_root, listens):
    rows = listens.dropna(subset=["sessionId", "artist"])
    sets = defaultdict(set)
    for s, a in zip(rows.sessionId, rows.artist):
        sets[int(s)].add(a)
    shared = Counter()
    for artists in sets.values():
        for x, y in itertools.combinations(sorted(artists), 2):
            shared[(x, y)] += 1
    parent = {a: a for s in sets.values() for a in s}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a
    for (x, y), c in shared.items():
        if c >= 3:
            rx, ry = find(x), find(y)
            if rx != ry:
                parent[max(rx, ry)] = min(rx, ry)
    members = defaultdict(list)
    for a in parent:
        members[find(a)].append(a)
    want = {a: (min(m), len(m)) for m in members.values() for a in m}
    got = {r.artist: (r.component, r.component_size)
           for r in models.artist_co_listen_components(spark, f"{data_root}/odd").collect()}
    assert got == want


def test_song_transition_rank(spark, data_root, listens):
    rows = listens.dropna(subset=["sessionId", "artist", "song", "itemInSession"])
    rows = rows.sort_values(["sessionId", "itemInSession", "event_time"], na_position="first",
                            kind="stable")
    weights = Counter()
    for _, g in rows.groupby("sessionId", sort=False):
        seq = list(zip(g.artist, g.song))
        for x, y in zip(seq, seq[1:]):
            if x != y:
                weights[(x, y)] += 1
    nodes = sorted({n for e in weights for n in e})
    out = defaultdict(float)
    for (x, _), w in weights.items():
        out[x] += w
    n = len(nodes)
    r = {v: 1 / n for v in nodes}
    for _ in range(2000):
        dang = sum(r[v] for v in nodes if out[v] == 0)
        nxt = {v: 0.15 / n + 0.85 * dang / n for v in nodes}
        for (x, y), w in weights.items():
            nxt[y] += 0.85 * r[x] * w / out[x]
        delta = sum(abs(nxt[v] - r[v]) for v in nodes)
        r = nxt
        if delta < 1e-13:
            break
    got = {(row.artist, row.song): row.score
           for row in models.song_transition_rank(spark, f"{data_root}/odd").collect()}
    assert set(got) == set(nodes)
    assert all(abs(got[v] - r[v]) < 1e-9 for v in nodes)
