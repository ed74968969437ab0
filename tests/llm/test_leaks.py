"""Benchmark items in documents, against set arithmetic in plain Python."""

import random

from eventlake.llm.leaks import find_leaks, without_leaks


def parts(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def contains(text, item):
    """Whether a text has four fifths of an item's shingles; items of 3 or 4 words must stand in it."""
    words, sought = (text or "").lower().split(), (item or "").lower().split()
    if 3 <= len(sought) < 5:
        return any(words[i:i + len(sought)] == sought for i in range(len(words)))
    return bool(sought) and 100 * len(parts(item) & parts(text)) >= 80 * len(parts(item))


def test_pairs_equal_set_arithmetic(spark):
    # Made-up items of all sizes, planted whole or with changed words, and odd rows.
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(5000)}"
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([1, 2, 3, 4, 5, 6, 9, 15, 30, 31, 40, 90, 300])]
    items += [(90, None), (91, ""), (None, "x1 x2 x3 x4 x5 x6 x7")]
    docs = [(900, None), (901, ""), (902, items[1][1].upper()), (903, "a X1 x2 x3 x4 x5 x6 x7 b")]
    for i in range(150):
        own = [word() for _ in range(rng.choice([3, 50, 900]))]
        planted = (rng.choice(items)[1] or "").split()
        for _ in range(rng.choice([0, 0, 1, 2])):
            if planted:
                planted[rng.randrange(len(planted))] = "changed"
        at = rng.randrange(len(own))
        docs.append((i, " ".join(own[:at] + planted + own[at:])))
    docs.append(docs[-1])
    want = set()
    for d, text in docs:
        for i, item in items:
            if contains(text, item):
                want.add((d, i))
    assert {i for _, i in want} >= {2, 3}
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = [(r["doc_id"], r["item_id"]) for r in find_leaks(table, bench).collect()]
    assert len(found) == len(set(found)) and set(found) == want
    left = [r["doc_id"] for r in without_leaks(table, bench).collect()]
    assert sorted(left) == sorted(d for d, _ in docs if d not in {x for x, _ in want})
    assert find_leaks(table.limit(0), bench).count() == find_leaks(table, bench.limit(0)).count() == 0


def test_clashing_column_names(spark):
    docs = spark.createDataFrame([(1, "one two three four five six", "x", 2)],
                                 "doc_id long, text string, _leak_id string, _leak_hash long")
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    assert without_leaks(docs, items).count() == 0
