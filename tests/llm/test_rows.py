"""Operators that treat each text by itself, against plain Python."""

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.llm import jobs, packing, quality, rules, tokens

# Made-up texts: empty, NULL, white space only, repeated lines and words, odd spaces.
TEXTS = [None, "", " \n\t ", "one", "a b c d e", "a b c d e f a b c d e f", "x " * 40 + "\n\n y",
         "Same line here\nother\nSame line here\n \nother", "# $ % a*b & <c> | d e f",
         "Ünï çødé\tand\x0btabs\x0cfeeds\r\nends  double   triple \n  mixed", "a-b! " * 9 + "!!",
         "x <|endoftext|> y<|endoftext|>", " lead and trail ", "wörd " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", None), (3, "one", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, measures string").repartition(3)


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    seen, covered = {}, set()
    for i in range(len(words) - 4):
        seen.setdefault(tuple(words[i:i + 5]), []).append(i)
    for places in seen.values():
        if len(places) > 1:
            covered |= {i + k for i in places for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_rule_counts(docs):
    rows = rules.apply_rules(docs).select("text", "measures", "base_failed", "kept").collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        want = counts(r["text"])
        m = r["measures"]
        assert (m["n_words"], m["word_chars"], m["n_symbols"], m["n_dup_lines"], m["n_repeat_words"]) == want
        assert r["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r["kept"] and r["base_failed"])


def test_rule_counts_of_documents(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    for r in rules.measure_text(docs).select("text", "measures").collect():
        m = r["measures"]
        assert (m["n_words"], m["word_chars"], m["n_symbols"], m["n_dup_lines"],
                m["n_repeat_words"]) == counts(r["text"])


def test_rules_hold_measures_against_the_table(spark):
    docs = spark.createDataFrame([(1, "$$$ word " * 3 + "seven other plain words follow right after"), (2, "the cat sat on a mat "
                                  "while two dogs slept by the old door")], "doc_id long, text string")
    got = {r["doc_id"]: r["broken"] for r in rules.apply_rules(docs).collect()}
    assert got == {1: ["symbols_per_word"], 2: []}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_whole_texts(spark, docs, small_tables, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    every = docs.select("text").union(
        spark.read.parquet(f"{small_tables}/documents.parquet").select("text"))
    rows = tokens.count_tokens(every, path).collect()
    with open(path, "rb") as f:
        whole = tokens._encoder(name, f.read())
    assert [r["n_tokens"] for r in rows] == whole([r["text"] or "" for r in rows])
    assert len(rows) == every.count()


def test_quality_separates_held_out_labels(spark, data_root):
    tables = f"{data_root}/sf0.1"
    got = jobs.quality_scores(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    rows = got.where("held_out").select("doc_id", "score", "predicted", "quality").collect()
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0 for r in rows)
    good = [r["score"] for r in rows if r["quality"] == 1]
    bad = [r["score"] for r in rows if r["quality"] == 0]
    pairs = [(g > b) + 0.5 * (g == b) for g in good for b in bad]
    assert sum(pairs) / len(pairs) > 0.98
    assert sum(r["predicted"] == 1 for r in rows if r["quality"] == 1) / len(good) > 0.95


def test_quality_of_odd_rows(spark, docs):
    labels = spark.createDataFrame([(1, 1), (None, 0), (99, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scores = {r["score"] for r in quality.score_quality(docs, model).collect()}
    assert len(scores) == 1 and scores.pop() > 0.9  # only good examples: their share of the labels
    assert quality.score_quality(docs.limit(0), model).count() == 0


def test_packing_keeps_every_text(spark, docs):
    costs = {8: 8, 32: 40, 128: 200}
    rows = packing.pack(docs, costs).collect()
    texts = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"] or -1, r["piece"])):
        if r["doc_id"] in (None, 3):
            continue
        text = TEXTS[r["doc_id"]] or ""
        piece = text[r["start"]:r["end"]]
        assert len(piece.encode().split()) == r["n_words"]
        texts[r["doc_id"]] = texts.get(r["doc_id"], "") + piece
    assert all(texts[i] == (t or "") for i, t in enumerate(TEXTS) if i != 3)
    by_sequence = {}
    for r in rows:
        assert (r["sequence_id"] is None) == (r["n_words"] == 0)
        if r["n_words"]:
            by_sequence.setdefault(r["sequence_id"], []).append(r)
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r["position"])
        used = 0
        for r in pieces:
            assert r["position"] == used
            used += r["n_words"]
        assert pieces[0]["sequence_length"] == min(c for c in costs if c >= used)


def test_packing_of_nearly_equal_lengths():
    lengths = np.random.default_rng(1).integers(290, 311, 5000)
    sequence, offset, sizes = packing.best_fit(lengths, packing.SEQUENCE_COSTS)
    places = sorted(zip(sequence, offset, lengths))
    assert all(a + n == b if s == t else b == 0 for (s, a, n), (t, b, _) in zip(places, places[1:]))
    assert (np.bincount(sequence, lengths) <= sizes).all()
    # Sequences of 512 words would hold one piece each; longer ones hold several pieces.
    assert sum(packing.SEQUENCE_COSTS[n] for n in sizes) < 1.25 * lengths.sum()


def test_pieces_have_their_text(spark):
    # Made-up rows, some without an id and some that share one.
    docs = spark.createDataFrame([(1, "a b c  d\ne"), (2, "ü x"), (None, "no id"), (3, "same"), (3, "same"),
                                  (3, "other text of three"), (None, None)], "doc_id long, text string")
    got = [(r["doc_id"], r["piece"], r["text"]) for r in packing.pack(docs, {2: 2, 4: 4}).collect()]
    assert sorted(got, key=str) == sorted([
        (1, 0, "a b c  d\n"), (1, 1, "e"), (2, 0, "ü x"), (None, 0, "no id"), (3, 0, "same"), (3, 0, "same"),
        (3, 0, "other text of three"), (None, 0, None)], key=str)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert packing.pack(none).count() == rules.apply_rules(none).count() == 0
    assert none.withColumn("x", F.lit(1)).count() == 0
