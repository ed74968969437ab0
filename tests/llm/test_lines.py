"""Repeated runs of lines against a search through all earlier places."""

import random

import pytest

from eventlake.llm.lines import without_repeats


def expected(rows, least):
    """Texts after deletion, by comparing every run with every earlier start."""
    docs, out = sorted(rows), {}
    kept = {i: [(k, x) for k, x in enumerate(t.split("\n")) if x.strip()] for i, t in docs}
    starts = [(i, a) for i, _ in docs for a in range(len(kept[i]))]
    for i, text in docs:
        gone, lines = set(), kept[i]
        for a in range(len(lines)):
            longest = 0
            for j, b in starts:
                if (j, b) >= (i, a):
                    break
                n = 0
                while a + n < len(lines) and b + n < len(kept[j]) and lines[a + n][1] == kept[j][b + n][1]:
                    n += 1
                longest = max(longest, n)
            if sum(len(x.split()) for _, x in lines[a:a + longest]) >= least:
                gone |= {k for k, _ in lines[a:a + longest]}
        out[i] = "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_runs_equal_search(spark, seed):
    # Made-up lines of one to four words, so that runs repeat in many lengths.
    rng = random.Random(seed)
    pool = [" ".join(["abcdefgh"[k]] * (1 + k % 4)) for k in range(8)] + [""]
    rows = []
    for i in range(25):
        lines = [rng.choice(pool + [f"own {rng.random()}"] * 4) for _ in range(rng.randrange(25))]
        if rows and rng.random() < 0.6:
            source = rng.choice(rows)[1].split("\n")
            at = rng.randrange(len(source))
            lines[3:3] = source[at:at + rng.randrange(15)]
        rows.append((i, "\n".join(lines)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["text"] for r in without_repeats(docs, min_words=7).collect()}
    assert got == expected(rows, 7)


def test_odd_rows(spark):
    long = " ".join(map(str, range(60)))
    docs = spark.createDataFrame(
        [(None, long, 1), (1, long, 2), (1, long, 3), (2, None, 4), (3, "", 5), (4, f"a\n{long}\n\nb", 6)],
        "doc_id long, text string, n_deleted int")
    got = sorted((str(r["doc_id"]), r["text"], r["n_deleted"]) for r in without_repeats(docs).collect()
                 if r["text"] is not None)
    assert got == [("1", "", 1), ("1", "", 1), ("3", "", 0), ("4", "a\n\nb", 1), ("None", long, 0)]
    assert without_repeats(docs).count() == 6
    assert without_repeats(docs.limit(0)).count() == 0


def test_words_are_not_counted_by_spaces(spark):
    # Made-up code with deep indentation, and a passage whose words are separated by tabs.
    code = "\n".join([" " * 25 + "}", " " * 25 + "]"])
    tabs = "\t".join(map(str, range(60)))
    docs = spark.createDataFrame([(1, f"a\n{code}\n{tabs}"), (2, f"b\n{code}\nc"), (3, f"d\n{tabs}")],
                                 "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in without_repeats(docs).collect()}
    assert got == {1: f"a\n{code}\n{tabs}", 2: f"b\n{code}\nc", 3: "d"}
