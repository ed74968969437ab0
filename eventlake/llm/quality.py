"""Text quality from compressed sizes.

Two zstandard dictionaries are built, one from good and one from bad labelled
texts. A text that the good dictionary shortens more than the bad one resembles
the good texts. The difference of the two compressed sizes per byte, together with
the compressed size per byte itself (a text that repeats one word compresses well
under either dictionary), is turned into a probability by logistic calibration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Texts are compressed in pieces, so that the dictionary and not the text's own
# beginning explains most of each piece, however long the text.
PIECE_BYTES = 512
DICTIONARY_BYTES = 65536
LEVEL = 3


def _pieces(raw: bytes) -> list[bytes]:
    return [raw[i:i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train one."""
    pieces = [p for t in texts for p in _pieces(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False,
                                    write_dict_id=False)


@dataclass(frozen=True)
class CompressionQuality:
    """Both dictionaries and the calibration weights (constant, difference, size)."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def features(self, texts: list[bytes]) -> np.ndarray:
        good, bad = _compressor(self.good), _compressor(self.bad)
        rows = np.zeros((len(texts), 3))
        for row, raw in zip(rows, texts):
            pieces = _pieces(raw)
            g = sum(len(good.compress(p)) for p in pieces)
            b = sum(len(bad.compress(p)) for p in pieces)
            row[:] = 1, (b - g) / max(len(raw), 1), g / max(len(raw), 1)
        return rows

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ np.array(self.weights), -50, 50)))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton steps with a slight ridge."""
    beta, ridge = np.zeros(x.shape[1]), 1e-3 * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -50, 50)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge,
                               x.T @ (weight * (y - p)) - ridge @ beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return beta


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 1000,
                max_chars: int = 32768) -> CompressionQuality:
    """Fit on labelled documents: ``docs`` (doc_id, text), ``labels`` (doc_id, ``label`` 0 or 1).

    The model is fitted on a bounded sample: the ``per_class`` labelled ids of each
    class that come first in hash order, leaving out texts over ``max_chars``
    characters. They build the dictionaries, and calibrate the score with each class
    weighted by its share of all labels. Rows without an id, label or
    text are no examples. Without examples of both classes every text scores the
    share of label 1 (0.5 without any labels).
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("y")) \
        .where(F.col("doc_id").isNotNull() & F.col("y").isin(0, 1))
    share = {r["y"]: r["count"] for r in known.groupBy("y").count().collect()}
    parts = [known.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
             for y in (0, 1)]
    chosen = parts[0].union(parts[1]).dropDuplicates(["doc_id"])
    rows = docs.select("doc_id", "text").where(F.length("text").between(1, max_chars)) \
        .join(F.broadcast(chosen), "doc_id") \
        .select("y", "text", F.xxhash64("doc_id", "text").alias("h")).orderBy("h").collect()
    texts = {y: [r["text"].encode() for r in rows if r["y"] == y] for y in (0, 1)}
    prior = (share.get(1, 0) + 1e-3) / (sum(share.values()) + 2e-3)
    if min(len(texts[0]), len(texts[1])) < 2:
        return CompressionQuality(b"", b"", (float(np.log(prior / (1 - prior))), 0.0, 0.0))
    # Each half is measured with the dictionaries of the other one, as texts that are in
    # a dictionary would compress too well.
    x = {0: [], 1: []}
    for half in (0, 1):
        other = CompressionQuality(*(_dictionary(texts[y][1 - half::2]) for y in (1, 0)))
        for y in (0, 1):
            x[y].append(other.features(texts[y][half::2]))
    x = [np.concatenate(x[y]) for y in (0, 1)]
    y = np.repeat([0.0, 1.0], [len(f) for f in x])
    weight = np.concatenate([np.full(len(f), len(y) * p / len(f))
                             for f, p in zip(x, (1 - prior, prior))])
    beta = _logistic(np.concatenate(x), y, weight)
    return CompressionQuality(_dictionary(texts[1]), _dictionary(texts[0]), tuple(map(float, beta)))


def score_quality(docs: DataFrame, model: CompressionQuality, text: str = "text",
                  score: str = "score") -> DataFrame:
    """``docs`` with a column ``score``: how likely each whole text is a good one (0 to 1).

    NULL texts score as empty ones. An input column named ``score`` is replaced.
    """
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.scores([(t or "").encode() for t in batch]))

    return docs.withColumn(score, scored(F.coalesce(F.col(text), F.lit(""))))
