"""Personal data in texts: fixed patterns, and a skip-chain conditional random field.

The patterns find e-mail and IP addresses, card and phone numbers. The random field then
labels all tokens that could be part of such data. Neighbouring tokens share a potential,
and so do equal or similar ones however far apart, so that a number found once is also
found where it is written in a way that no pattern allows. Loopy message passing makes
the labels of a document agree. The field learns from what the patterns find.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
HINT = re.compile(r"[0-9@]")
TOKEN = re.compile(r"\S+")
ROUNDS = 20
CERTAIN = 0.95

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Matches of the four patterns by kind and place (code points, end exclusive)."""
    spans, done = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > done and LOCAL.match(text[start - 1]):
            start -= 1
        if start < m.start():
            spans.append(("email", start, m.end()))
            done = m.end()
    for m in IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for kind, pattern, fewest, most in (("card", CARD, 13, 19), ("phone", PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if fewest <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                spans.append((kind, *m.span()))
    return spans


def _tokens(text: str) -> list[tuple[int, int]]:
    """Tokens with a digit or @; all others are certain to be no personal data."""
    found, end = [], -1
    for m in HINT.finditer(text):
        if m.start() >= end:
            start = m.start()
            while start > max(end, 0) and not text[start - 1].isspace():
                start -= 1
            end = TOKEN.match(text, m.start()).end()
            found.append((start, end))
    return found


def _features(token: str) -> list[float]:
    digits, n = sum(c.isdigit() for c in token), len(token)
    letters = sum(c.isalpha() for c in token)
    core = token.strip(".,;:!?\"'()")
    return [1, "@" in token, core.count(".") == 3, core.count(".") in (1, 2), token[0] == "+",
            token[0] == "(", "-" in core, "=" in token or '"' in token, letters == 0, letters > digits,
            digits == n, digits <= 4, 5 <= digits <= 8, 9 <= digits <= 12, 13 <= digits <= 19, digits > 19,
            digits / n]


def _edges(text: str, tokens: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbours, and of each token and the last equal or similar one before it."""
    near = [(i, i + 1) for i, (a, b) in enumerate(zip(tokens, tokens[1:])) if b[0] - a[1] <= 1]
    last, far = {}, []
    for i, (a, b) in enumerate(tokens):
        word = re.sub(r"\W", "", text[a:b].lower())
        if len(word) >= 7:
            if word in last:
                far.append((last[word], i))
            last[word] = i
    return np.array(near, int).reshape(-1, 2), np.array(far, int).reshape(-1, 2)


def _labels(tokens: list[tuple[int, int]], spans: list[Span]) -> np.ndarray:
    labels = np.zeros(len(tokens), int)
    begins, ends = [a for a, _ in tokens], [b for _, b in tokens]
    for kind, start, end in spans:
        labels[bisect_right(ends, start):bisect_left(begins, end)] = 1 + KINDS.index(kind)
    return labels


@dataclass(frozen=True)
class SkipChainField:
    """Weights per label and feature, and log potentials of neighbours and similar tokens."""

    weights: np.ndarray
    near: np.ndarray
    far: np.ndarray

    def marginals(self, text: str, tokens: list[tuple[int, int]]) -> np.ndarray:
        """The probability of each label for each token after loopy message passing."""
        unary = np.array([_features(text[a:b]) for a, b in tokens], float) @ self.weights
        near, far = _edges(text, tokens)
        source = np.concatenate([near[:, 0], near[:, 1], far[:, 0], far[:, 1]])
        target = np.concatenate([near[:, 1], near[:, 0], far[:, 1], far[:, 0]])
        back = np.concatenate([np.arange(len(near)) + len(near), np.arange(len(near)),
                               np.arange(len(far)) + 2 * len(near) + len(far),
                               np.arange(len(far)) + 2 * len(near)])
        pair = np.concatenate([np.repeat(p[None], n, 0) for p, n in (
            (self.near, len(near)), (self.near.T, len(near)), (self.far, len(far)), (self.far.T, len(far)))])
        sent = np.zeros((len(source), unary.shape[1]))
        for _ in range(ROUNDS if len(source) else 0):
            belief = unary.copy()
            np.add.at(belief, target, sent)
            x = (belief[source] - sent[back])[:, :, None] + pair
            top = x.max(1)
            new = top + np.log(np.exp(x - top[:, None]).sum(1))
            new -= new.max(1, keepdims=True)
            change = np.abs(new - sent).max()
            sent = (sent + new) / 2
            if change < 1e-3:
                break
        belief = unary.copy()
        np.add.at(belief, target, sent)
        p = np.exp(belief - belief.max(1, keepdims=True))
        return p / p.sum(1, keepdims=True)

    def spans(self, text: str, known: list[Span]) -> list[Span]:
        """Further spans: tokens of a certain label that touch no span of the patterns."""
        tokens = _tokens(text)
        if not tokens:
            return []
        p = self.marginals(text, tokens)
        taken = _labels(tokens, known) > 0
        sure = (p.argmax(1) > 0) & (p.max(1) >= CERTAIN) & ~taken
        return [(KINDS[p[i].argmax() - 1], *tokens[i]) for i in np.flatnonzero(sure)]


def fit_field(docs: DataFrame, sample: int = 2000, max_chars: int = 20000) -> SkipChainField:
    """Fit piece by piece: a softmax regression per token, and label pairs by their frequency.

    The examples are at most ``sample`` different texts with a digit or @ of up to
    ``max_chars`` characters, first in hash order; their labels are what the patterns find.
    Hashes are compared first, so that only these texts leave their tasks.
    """
    texts = docs.select(F.xxhash64("text").alias("hash"), "text").where(F.length("text") <= max_chars) \
        .where(F.col("text").rlike("[0-9@]"))
    last = texts.select("hash").distinct().orderBy("hash").limit(sample).agg(F.max("hash")).first()[0]
    rows = texts.where(F.col("hash") <= last).groupBy("hash").agg(F.first("text").alias("text")) \
        .orderBy("hash").select("text").collect() if last is not None else []
    x, y, n = [np.zeros((0, len(_features("0"))))], [np.zeros(0, int)], len(KINDS) + 1
    pairs = np.full((2, n, n), 0.5)
    for (text,) in rows:
        tokens = _tokens(text)
        labels = _labels(tokens, pattern_spans(text))
        x.append(np.array([_features(text[a:b]) for a, b in tokens], float))
        y.append(labels)
        for counts, edges in zip(pairs, _edges(text, tokens)):
            np.add.at(counts, (labels[edges[:, 0]], labels[edges[:, 1]]), 1)
    x, y = np.concatenate(x), np.concatenate(y)
    weights, wanted = np.zeros((x.shape[1], n)), np.eye(n)[y]
    for step in range(500 if len(x) else 0):
        z = x @ weights
        p = np.exp(z - z.max(1, keepdims=True))
        weights += x.T @ (wanted - p / p.sum(1, keepdims=True)) / len(x) - 1e-4 * weights
    if not len(x):
        weights[0, 0] = 10  # nothing to learn from: no token is personal data
    joint = pairs / pairs.sum((1, 2), keepdims=True)
    alone = joint.sum(2, keepdims=True) * joint.sum(1, keepdims=True)
    near, far = np.log(joint / alone)
    return SkipChainField(weights, near, far)


def listed(spans: list[Span]) -> str:
    """kind:start:end of all spans by kind, then place."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def find_private(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """``docs`` with the struct column ``private``.

    Its fields: n_email, n_ip, n_card, n_phone (pattern matches), ``base_sha256`` (of their
    list) and ``spans`` (the list of all spans, the field's included). NULL texts count as
    empty. An input column named ``private`` is replaced.
    """
    schema = ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string"

    @F.pandas_udf(schema)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                text = text or ""
                base = pattern_spans(text) if HINT.search(text) else []
                more = field.spans(text, base) if HINT.search(text) else []
                rows.append((*(sum(s[0] == k for s in base) for k in KINDS),
                             hashlib.sha256(listed(base).encode()).hexdigest(), listed(base + more)))
            yield pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return docs.withColumn("private", found(F.coalesce(F.col("text"), F.lit(""))))
