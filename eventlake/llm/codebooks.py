"""Vectors compressed to four bytes: the nearest codebook entry of each quarter.

A vector's quarters are coded by one codebook each (product quantisation). Codebooks are
learned from all vectors by a few rounds of assigning and averaging, in whole numbers, so
that results do not depend on how rows are spread over tasks.

The nearest entry is found by slicing: per dimension the entries are sorted, and the mask
at place i names the first i of them. A radius around a coordinate selects a range of
places, whose two masks give the entries in that slice; the entries in all slices are the
candidates. If the nearest candidate lies within the radius, no other entry is nearer;
otherwise the search goes on with a larger radius.

Odd rows: vectors that are NULL, empty, or hold a NULL or non-finite component are dropped,
as are vectors of another length than the commonest (the longest of equally common ones),
if that is a multiple of four. Components are kept within -131072 to 131072. Rows that
share an id are coded one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
_LIMIT = 1 << 27  # sums of squares still fit in 64 bits
_BLOCK = 2048  # vectors compared with a codebook at a time


class Slices:
    """A codebook, ready for exact searches of the nearest entry."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, 0).T.copy()
        words = -(-len(entries) // 64)
        bits = np.zeros((len(entries), words), np.uint64)
        at = np.arange(len(entries))
        bits[at, at // 64] = np.uint64(1) << (at % 64).astype(np.uint64)
        # masks[d, i]: the i entries with the smallest coordinates in dimension d.
        self.masks = np.zeros((entries.shape[1], len(entries) + 1, words), np.uint64)
        self.masks[:, 1:] = np.bitwise_or.accumulate(bits[order.T], axis=1)
        apart = self._distances(entries, np.float64)
        np.fill_diagonal(apart, np.inf)
        near = apart.min(1) if len(entries) > 1 else np.ones(1)
        self.radius = max(1, int(np.sqrt(np.median(near))))

    def _distances(self, points: np.ndarray, kind: type) -> np.ndarray:
        """Squared distances of all points to all entries, exact for whole numbers."""
        p, e = points.astype(kind), self.entries.astype(kind)
        return (p * p).sum(1)[:, None] + (e * e).sum(1) - 2 * (p @ e.T)

    def candidates(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Which entries lie within the point's radius in every dimension."""
        found = np.full((len(points), self.masks.shape[2]), ~np.uint64(0))
        for d, values in enumerate(self.sorted):
            first = np.searchsorted(values, points[:, d] - radius, "left")
            last = np.searchsorted(values, points[:, d] + radius, "right")
            found &= self.masks[d, last] ^ self.masks[d, first]
        return np.unpackbits(found.view(np.uint8), axis=1, bitorder="little")[
            :, :len(self.entries)].astype(bool)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per point the nearest entry (the first of equally near ones) and its squared distance."""
        entry, error = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        largest = max(np.abs(points).max(initial=0), np.abs(self.entries).max())
        small = 4 * points.shape[1] * int(largest) ** 2 < 2**53
        for start in range(0, len(points), _BLOCK):
            rows = np.arange(start, min(start + _BLOCK, len(points)))
            radius = np.full(len(rows), self.radius, np.int64)
            while len(rows):
                apart = self._distances(points[rows], np.float64 if small else np.longdouble)
                apart[~self.candidates(points[rows], radius)] = np.inf
                best = apart.argmin(1)
                least = apart[np.arange(len(rows)), best]
                done = least <= radius.astype(apart.dtype) ** 2
                entry[rows[done]], error[rows[done]] = best[done], least[done].astype(np.int64)
                wider = np.where(np.isinf(least), 2 * radius,
                                 np.ceil(np.sqrt(np.where(np.isinf(least), 0, least))) + 1)
                rows, radius = rows[~done], wider[~done].astype(np.int64)
        return entry, error


def _whole(vectors: pa.Array, width: int) -> np.ndarray:
    """The scaled components of vectors of ``width`` finite components as whole numbers."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(flat.reshape(-1, width) * SCALE), -_LIMIT, _LIMIT).astype(np.int64)


def _usable(vector: Column) -> Column:
    """Whether a vector has components and all are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce((F.size(vector) > 0) & (F.size(vector) % PARTS == 0) & finite, F.lit(False))


def _seeds(vectors: DataFrame) -> DataFrame:
    """The vectors with the smallest ids. Ids are compared first, so that no task sends
    vectors that are not among them."""
    ids = vectors.select("vec_id").where("vec_id is not null").orderBy("vec_id").limit(ENTRIES)
    last = ids.agg(F.max("vec_id")).first()[0]
    near = vectors.where(F.col("vec_id") <= last) if last is not None else vectors
    return near.orderBy("vec_id", "vector").limit(ENTRIES)


def _sums(vectors: DataFrame, books: list[Slices], width: int) -> DataFrame:
    """Per part and entry: how many parts are nearest to it, and their sums."""
    size = width // PARTS

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((PARTS, ENTRIES), np.int64)
        sums = np.zeros((PARTS, ENTRIES, size), np.int64)
        for batch in batches:
            whole = _whole(batch.column(0), width)
            for p, book in enumerate(books):
                points = whole[:, p * size:(p + 1) * size]
                entry, _ = book.nearest(points)
                order = np.argsort(entry, kind="stable")
                used, firsts = np.unique(entry[order], return_index=True)
                if len(used):
                    sums[p, used] += np.add.reduceat(points[order], firsts, axis=0)
                    counts[p] += np.bincount(entry, minlength=ENTRIES)
        p, e = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(p), "entry": pa.array(e), "n": pa.array(counts[p, e]),
            "sums": pa.array(list(sums[p, e]), pa.list_(pa.int64()))})

    per_task = vectors.select("vector").mapInArrow(
        added, "part long, entry long, n long, sums array<long>")
    return per_task.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(size)))
        .alias("sums"))


def usable_vectors(rows: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """Rows whose vectors can be coded, the vector as column ``vector``, and its length.

    Other columns stay, except those named like what coding adds.
    """
    others = [c for c in rows.columns
              if c.lower() not in (vector.lower(), "vector", "code", "error")]
    fit = rows.select(*others, F.col(vector).alias("vector")).where(_usable(F.col("vector")))
    widths = fit.groupBy(F.size("vector").alias("width")).count()
    commonest = widths.orderBy(F.desc("count"), F.desc("width")).first()
    width = commonest["width"] if commonest else PARTS
    return fit.where(F.size("vector") == width), width


def learn_codebooks(vectors: DataFrame, width: int) -> np.ndarray:
    """Codebooks of the ``vector`` column as an array (part, entry, position).

    They start as the parts of the vectors with the smallest ``vec_id``. Each round
    replaces every entry by the rounded-down mean of the parts nearest to it; entries that
    are nearest to none stay. A round sends one row per entry to Spark's driver.
    """
    first = _seeds(vectors.select("vec_id", "vector")).toArrow().column("vector").combine_chunks()
    books = _whole(first, width).reshape(-1, PARTS, width // PARTS).transpose(1, 0, 2).copy()
    if not books.shape[1]:
        return books
    for _ in range(ROUNDS):
        for row in _sums(vectors, [Slices(b) for b in books], width).collect():
            books[row["part"], row["entry"]] = np.array(row["sums"], np.int64) // row["n"]
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """All columns but ``vector``, with ``code`` and ``error`` (the squared distance to the
    vector that the code stands for)."""
    parts, _, size = books.shape
    kept = vectors.drop("vector")
    if not books.shape[1]:
        return kept.withColumns({"code": F.lit(None).cast("string"), "error": F.lit(None).cast("long")})
    slices = [Slices(b) for b in books]
    names = [*kept.columns, "code", "error"]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _whole(batch.column(batch.num_columns - 1), parts * size)
            found = [s.nearest(whole[:, p * size:(p + 1) * size]) for p, s in enumerate(slices)]
            codes = np.stack([e for e, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([c.tobytes().hex() for c in codes], pa.string()),
                 pa.array(sum(d for _, d in found))], names)

    schema = StructType([*kept.schema, StructField("code", StringType()), StructField("error", LongType())])
    return vectors.select(*kept.columns, "vector").mapInArrow(coded, schema)


def digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
