"""Near-duplicate classes against all pairs; all texts are made up for the test."""

import random

import numpy as np
import pytest

from eventlake.llm import minhash

SCHEMA = "doc_id long, text string, band int, digest string"


def _shingles(text):
    words = [w.lower() for w in (text or "").split()]
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def _components(rows):
    sets = [_shingles(text) for _, text, *_ in rows]
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            both = len(x & sets[j])
            if x and sets[j] and 100 * both >= 80 * (len(x) + len(sets[j]) - both):
                label[root(i)] = root(j)
    least = {}
    for i, (doc_id, *_) in enumerate(rows):
        if doc_id is not None:
            least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return [(doc_id, len(sets[i]), least.get(root(i))) for i, (doc_id, *_) in enumerate(rows)]


@pytest.mark.parametrize("block", [1000, 7])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", " \t\n", "one", "ONE", "one two three", "a b c d", "A b\tc  D"]
    for size in (60, 200, 3000):
        base = rng.choices(words, k=size)
        texts += [" ".join(base)] * 3
        for _ in range(25):  # a group of near copies, some of them a chain of changes
            changed = list(base)
            for _ in range(rng.randrange(1, 1 + size // 30)):
                changed[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(changed))
            base = changed if rng.random() < 0.3 else base
    rng.shuffle(texts)
    rows = [(i * 37 % 1009, text, 1, "x") for i, text in enumerate(texts)]
    rows += [(None, texts[5], 1, "x"), (None, "only here without an id", 1, "x"), rows[9], rows[9]]
    got = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    key = repr
    assert sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got), key=key) == \
        sorted(_components(rows), key=key)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"] or r["component_id"] is None) for r in got)


def test_passages_that_many_quote_make_few_pairs(spark, monkeypatch):
    """Documents that share two passages, of which the first document has only one."""
    compared, pairs = minhash._compared, []

    def counted(found, texts):
        pairs.append(found.count())
        return compared(found, texts)

    monkeypatch.setattr(minhash, "_compared", counted)
    one, two = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("p", 60), ("q", 20)))
    rows = [(0, one + " " + " ".join(f"lead{i}" for i in range(15)), 1, "x")]
    rows += [(d, f"{one} {two} " + " ".join(f"own{d}x{i}" for i in range(30)), 1, "x") for d in range(1, 150)]
    rows += [(500 + d, rows[d][1] + " more", 1, "x") for d in range(1, 150, 10)]
    got = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {d: d - 500 if d > 500 else d for d, *_ in rows}
    assert sum(pairs) < 10 * len(rows)


def test_empty_table(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_signature_estimates_similarity():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2**63, 30_000).astype(np.uint64)
    a, b = pool[:20_000], pool[5_000:25_000]  # 15,000 of 25,000 shared
    equal = minhash.signature(a, 2000) == minhash.signature(b, 2000)
    assert abs(equal.mean() - 0.6) < 0.05
