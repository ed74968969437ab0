"""Personal data: patterns against their plain definitions, and the random field's additions."""

import random
import re

import numpy as np

from eventlake.llm import private

# The definitions, applied as they stand.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                  "card": 13 <= len(digits) <= 19 and private.luhn(digits), "phone": 9 <= len(digits) <= 15}
            if ok[kind]:
                found.append((kind, *m.span()))
    return found


def test_patterns_equal_definitions(small_tables, spark):
    # Made-up strings of the characters that matter, and the documents.
    rng = random.Random(1)
    texts = ["".join(rng.choice("a1.@-+ ()_%0925é") for _ in range(60)) for _ in range(4000)]
    texts += ["a@b.c_d@e.f", "@x.y", "4111 1111-11111111", "1.2.3.4.5.6.7.8 999.1.1.1", "+1 (555) 010-9999"]
    texts += [r["text"] or "" for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()]
    for text in texts:
        assert private.pattern_spans(text) == plain(text), text
    assert private.luhn("4111111111111111") and not private.luhn("4111111111111112")


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+" * 300_000):
        private.pattern_spans(text)


def test_odd_rows_and_additions(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text")
    field = private.fit_field(docs)
    # A made-up card number, once with a wrong digit.
    rows = [(1, None, 0), (2, "", 0), (None, "card 4111111111111111 and 4111111111111112 end", 0)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, private int")
    got = {r["doc_id"]: r["private"] for r in private.find_private(odd, field).collect()}
    assert got[1] == got[2] and got[1]["spans"] == ""
    assert got[None]["n_card"] == 1 and got[None]["spans"].startswith("card:5:21")
    assert private.fit_field(odd.limit(0)).spans("call 12345", []) == []


def test_equal_tokens_far_apart_agree():
    n = len(private.KINDS) + 1
    weights = np.zeros((len(private._features("0")), n))
    weights[4, 4] = 9  # a leading + speaks for a phone number, nothing else for anything
    field = private.SkipChainField(weights, np.zeros((n, n)), 9 * np.eye(n))
    text = "+15550109999 " + "word " * 50 + "15550109999 " + "word " * 50 + "987654321"
    assert field.spans(text, [("phone", 0, 12)]) == [("phone", 263, 274)]


def test_labels_of_very_many_spans():
    text = " ".join(f"user{i}@example.org" for i in range(100_000))  # made-up addresses
    tokens, spans = private._tokens(text), private.pattern_spans(text)
    assert len(spans) == 100_000 and private._labels(tokens, spans).all()
    assert private._labels([(0, 3), (4, 6), (6, 9)], [("ip", 3, 7)]).tolist() == [0, 2, 2]
