"""Packing documents into training sequences of several permitted lengths.

Documents are cut into pieces no longer than the longest sequence. Sequences are filled
one after another, each with the longest piece left and then always the longest that
still fits. This is tried for every permitted length, and the one with the least cost per
word that it really holds is taken, after shrinking to the shortest that holds its contents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Permitted lengths in words and what a sequence of each costs to train on: a part in
# proportion to its length and a part, for attention, that grows with the square.
SEQUENCE_COSTS = {n: n * (1 + n / 16384) for n in (512, 1024, 2048, 4096)}

# Pieces packed together and the bytes of their texts. They bound a task's memory;
# sequences are never short of pieces to fill them with at these numbers.
BLOCK_PIECES = 1 << 20
BLOCK_BYTES = 1 << 27


def cut(text: str, longest: int) -> list[tuple[int, int, int]]:
    """(start, end, words) of each piece; together the pieces are the whole text."""
    n = len(text.encode("utf-8", "surrogatepass").split())
    if n <= longest:
        return [(0, len(text), n)]
    starts = [m.start() for i, m in enumerate(WORD.finditer(text)) if i % longest == 0]
    edges = [0, *starts[1:], len(text)]
    return [(a, b, min(longest, n - i * longest))
            for i, (a, b) in enumerate(zip(edges, edges[1:]))]


def best_fit(lengths: np.ndarray, costs: dict[int, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece its sequence and offset there; for each sequence its final length.

    ``lengths`` lie between 1 and the longest permitted length.
    """
    permitted = sorted(costs)
    by_length = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths).tolist()
    ends = np.cumsum(left).tolist()
    # Bit n is set while pieces of n words are left.
    waiting = sum(1 << n for n, k in enumerate(left) if k)

    def filling(room: int) -> list[tuple[int, int]]:
        """Lengths and numbers of the pieces that would fill ``room`` words."""
        taken, fitting = [], waiting & ((2 << room) - 1)
        while fitting:
            n = fitting.bit_length() - 1
            k = min(left[n], room // n)
            taken.append((n, k))
            room -= n * k
            fitting &= (2 << min(room, n - 1)) - 1
        return taken

    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    sizes = []
    while waiting:
        options = []
        for c in permitted:
            if c >= waiting.bit_length() - 1:
                taken = filling(c)
                used = sum(n * k for n, k in taken)
                size = next(p for p in permitted if p >= used)
                options.append((costs[size] / used, size, taken))
        _, size, taken = min(options)
        used = 0
        for n, k in taken:
            own = by_length[ends[n] - k:ends[n]]
            sequence[own], offset[own] = len(sizes), used + n * np.arange(k)
            used += n * k
            ends[n] -= k
            left[n] -= k
            if not left[n]:
                waiting ^= 1 << n
        sizes.append(size)
    return sequence, offset, np.array(sizes, np.int64)


def pack(docs: DataFrame, costs: dict[int, float] = SEQUENCE_COSTS, doc_id: str = "doc_id",
         text: str = "text") -> DataFrame:
    """All documents in packed sequences, one row per piece.

    Columns: the id, ``piece`` (0, 1, ... within the document), ``start`` and ``end``
    (code points of the text, end exclusive), ``n_words``, ``sequence_id``,
    ``sequence_length``, ``position`` (words before the piece in its sequence) and the
    piece's own text under the name of the text column.
    The pieces of a document are its whole text. A NULL text or one without words has
    one piece without a sequence. Each partition is packed by itself, so nothing is
    shuffled and no sequence spans two tasks; repeated rows are packed like any others.
    """
    longest = max(costs)
    schema = StructType([
        docs.schema[doc_id], StructField("piece", IntegerType()), StructField("start", IntegerType()),
        StructField("end", IntegerType()), StructField("n_words", IntegerType()),
        StructField("sequence_id", LongType()), StructField("sequence_length", IntegerType()),
        StructField("position", IntegerType()), docs.schema[text]])

    def placed(held: list[tuple[pa.Array, pa.Array]], rows: list[tuple], first: int) -> Iterator[pa.RecordBatch]:
        piece, start, end, n = np.array(rows, np.int64).reshape(-1, 4).T
        full = n > 0
        sequence, position, lengths = best_fit(n[full], costs)
        where = np.cumsum(full) - 1

        def column(values: np.ndarray, kind: pa.DataType) -> pa.Array:
            values = values[where] if len(values) else np.zeros(len(full), np.int64)
            return pa.array(values, kind, mask=~full)

        size = lengths[sequence] if len(sequence) else sequence
        places = [*(pa.array(x, pa.int32()) for x in (piece, start, end, n)),
                  column(sequence + first, pa.int64()), column(size, pa.int32()), column(position, pa.int32())]
        at = 0
        for ids, texts in held:
            yield pa.RecordBatch.from_arrays([ids, *(x.slice(at, len(ids)) for x in places), texts], schema.names)
            at += len(ids)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A block has no more sequences than pieces.
        first = TaskContext.get().partitionId() << 33
        held, rows, size = [], [], 0
        for batch in batches:
            owners, texts = [], []
            for i, value in enumerate(batch.column(1)):
                whole = value.as_py()
                for k, (a, b, n) in enumerate(cut(whole or "", longest)):
                    rows.append((k, a, b, n))
                    owners.append(i)
                    texts.append(whole and whole[a:b])
            held.append((batch.column(0).take(pa.array(owners, pa.int64())), pa.array(texts, batch.column(1).type)))
            size += held[-1][1].nbytes
            if len(rows) >= BLOCK_PIECES or size >= BLOCK_BYTES:
                yield from placed(held, rows, first)
                first += len(rows)
                held, rows, size = [], [], 0
        if rows:
            yield from placed(held, rows, first)

    return docs.select(doc_id, F.col(text)).mapInArrow(packed, schema)
