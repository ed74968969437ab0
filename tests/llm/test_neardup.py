"""The similarity join against a comparison of all pairs."""

import random
import re

from eventlake.llm.neardup import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 \
        else {tuple(words)} if words else set()


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                label[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def test_components_equal_all_pairs(spark):
    # Made-up texts: chains of small edits, copies, boilerplate, short and empty ones.
    rng, rows = random.Random(5), []
    footer = " ".join(f"footer{i}" for i in range(60))
    for _ in range(12):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([6, 30, 90, 300]))]
        for _ in range(12):
            rows.append(" ".join(words) + (" " + footer if rng.random() < 0.3 else ""))
            for _ in range(rng.choice([0, 1, 1, 2])):
                words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    rows += [None, "", " \n", "A b", "a  B", "a b c d e", "a b c d e f", footer, footer.upper()]
    rows = list(enumerate(rows))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == expected(rows)


def test_documents(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got == expected(rows)


def test_rows_without_or_with_equal_ids(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (4, "other words"), (2, "other words"),
                                  (None, "alone here"), (None, None)], "doc_id long, text string")
    got = sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()),
                 key=str)
    assert got == sorted([(None, 2, 2), (4, 2, 2), (4, 2, 2), (4, 1, 2), (2, 1, 2), (None, 1, None),
                          (None, 0, None)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0
