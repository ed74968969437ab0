"""How text filters overlap: what each removes, alone and in every order of application.

Four filters look at one text; the fifth removes texts that a document with a smaller id
has as well. Equal texts are found with radix tries, in which each text is a path and its
end holds the smallest id: each task first inserts its own documents, so that copies
collapse where they are read. What remains is split into ranges by the beginning of the
text, one trie each. Beginnings that many texts share are lengthened until ranges are even.

Odd rows: a NULL text counts as empty, and empty texts equal each other. Of equal texts,
those without an id count as later than all others and not as copies of each other; nor do
rows that share an id. A NULL group counts as the empty one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.session import staged

# Filters in the order of their bits, by what makes a text fail.
FILTERS = "ABCDE"
SHORT, REPETITIVE, LOUD, SYMBOLS, COPY = (1 << i for i in range(len(FILTERS)))
_SYMBOLS = re.compile(rb"[#$%&*|]")
_CAPITALS = bytes(range(65, 91))

TRIE_BYTES = 32 << 20  # a task passes its trie on from this size of texts
RANGE_BYTES = 64 << 20
_NO_ID = 1 << 63


def text_failures(text: bytes, n_chars: int) -> int:
    """The filters that a text fails on its own, as bits.

    SHORT: under 200 words. REPETITIVE: less than half of the words are distinct. LOUD: more
    than 2 % of the characters are A-Z. SYMBOLS: holds one of ``#$%&*|``.
    """
    words = text.split()  # bytes split at the six ASCII white-space characters
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return (SHORT * (len(words) < 200) | REPETITIVE * (100 * len(set(words)) < 50 * len(words))
            | LOUD * (100 * capitals > 2 * n_chars) | SYMBOLS * (_SYMBOLS.search(text) is not None))


class Node:
    """A part of a text, ``text[start:end]``, on the way to all texts that go on from it."""

    __slots__ = ("text", "start", "end", "next", "id", "rows", "whole")

    def __init__(self, text: bytes, start: int, end: int):
        self.text, self.start, self.end = text, start, end
        self.next: dict[int, Node] = {}
        self.id, self.rows, self.whole = None, [], None


def _common(a: bytes, b: bytes) -> int:
    """How many bytes two texts share at their beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """A compressed trie of texts; the end of each holds the rows with its smallest id."""

    def __init__(self):
        self.root, self.size, self.copies = Node(b"", 0, 0), 0, []

    def _end(self, text: bytes) -> Node:
        node, at = self.root, 0
        while at < len(text):
            child = node.next.get(text[at])
            if child is None:
                child = node.next[text[at]] = Node(text, at, len(text))
                return child
            edge = child.text[child.start:child.end]
            if not text.startswith(edge, at):
                fork = Node(child.text, child.start, child.start + _common(edge, text[at:at + len(edge)]))
                child.start = fork.end
                fork.next[child.text[child.start]] = child
                node.next[text[at]] = child = fork
            node, at = child, at + child.end - child.start
        return node

    def add(self, text: bytes, doc_id: int | None, row: tuple) -> None:
        """Insert a text; rows with a larger id than an equal text has go to ``copies``."""
        key = _NO_ID if doc_id is None else doc_id
        end = self._end(text)
        if end.whole is None:
            end.id, end.whole = key, text
            self.size += len(text)
        elif key > end.id:
            self.copies.append(row)
            return
        elif key < end.id:
            self.copies += end.rows
            end.id, end.rows = key, []
        end.rows.append(row)

    def firsts(self) -> Iterator[tuple[bytes, tuple]]:
        """All texts with the rows that hold them first."""
        todo = [self.root]
        while todo:
            node = todo.pop()
            todo += node.next.values()
            for row in node.rows:
                yield node.whole, row


_COLUMNS = ["doc_id", "part", "failed"]


def _batches(rows: list[tuple], texts: list[bytes | None] | None = None) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(rows), 10_000):
        ids, parts, failed = zip(*rows[start:start + 10_000])
        columns = [pa.array(ids, pa.int64()), pa.array(parts, pa.string()), pa.array(failed, pa.int32())]
        if texts is None:
            yield pa.RecordBatch.from_arrays(columns, _COLUMNS)
        else:
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(texts[start:start + 10_000], pa.binary())], [*_COLUMNS, "text"])


def _judged(docs: DataFrame, part: str) -> DataFrame:
    """Rows with their failures, and with the text if copies may exist in other tasks."""
    def passed_on(trie: Trie) -> Iterator[pa.RecordBatch]:
        yield from _batches([(i, p, f | COPY) for i, p, f in trie.copies], [None] * len(trie.copies))
        found = list(trie.firsts())
        yield from _batches([row for _, row in found], [text for text, _ in found])

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie()
        for batch in batches:
            texts = batch.column(2)
            chars = pc.utf8_length(texts).to_pylist()
            for doc_id, name, text, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                             texts.cast(pa.binary()), chars):
                text = text.as_py()
                trie.add(text, doc_id, (doc_id, name, text_failures(text, n)))
                if trie.size >= TRIE_BYTES:
                    yield from passed_on(trie)
                    trie = Trie()
        yield from passed_on(trie)

    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        judged, "doc_id long, part string, failed int, text binary")


def _beginning(texts: DataFrame, total: int, ranges: int) -> F.Column:
    """The beginning of a text, long enough that no range of texts gets far too much.

    At most ``ranges`` beginnings can hold more than their share at a time.
    """
    length = 16
    key = F.substring("text", 1, length)
    heavy = F.lit(True)
    while True:
        start = F.substring("text", 1, length)
        crowded = texts.where(heavy).groupBy(start.alias("start")).agg(
            F.sum(F.octet_length("text")).alias("bytes"), F.max(F.octet_length("text")).alias("longest")) \
            .where((F.col("bytes") > total / ranges) & (F.col("longest") > length))
        found = [r[0] for r in crowded.select(F.xxhash64("start")).collect()]
        if not found:
            return key
        heavy = F.xxhash64(start).isin(found)
        length *= 8
        key = F.when(heavy, F.substring("text", 1, length)).otherwise(key)


def find_failures(docs: DataFrame, part: str = "source") -> DataFrame:
    """Per row of ``docs`` (doc_id, text and ``part``) the filters it fails: doc_id, part, failed.

    ``failed`` has a bit for each filter in the order of ``FILTERS``.
    """
    rows = staged(_judged(docs, part), "judged")
    open_rows = rows.where("text is not null")
    total = open_rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(tasks, total // RANGE_BYTES + 1)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie()
        for batch in batches:
            ids, parts, failed = (batch.column(i).to_pylist() for i in range(3))
            for row, text in zip(zip(ids, parts, failed), batch.column(3)):
                trie.add(text.as_py(), row[0], row)
        yield from _batches([(i, p, f | COPY) for i, p, f in trie.copies])
        yield from _batches([row for _, row in trie.firsts()])

    ranged = open_rows.repartitionByRange(ranges, _beginning(open_rows, total, ranges))
    return ranged.mapInArrow(compared, "doc_id long, part string, failed int") \
        .unionByName(rows.where("text is null").drop("text"))


def _orders() -> list[tuple[str, int, int, int]]:
    """All orders of the filters step by step: order, step, the filter and those before it."""
    bits = {name: 1 << i for i, name in enumerate(FILTERS)}
    return [("".join(order), i + 1, bits[name], sum(bits[x] for x in order[:i]))
            for order in permutations(FILTERS) for i, name in enumerate(order)]


def interactions(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part, order of the filters and step, what the step's filter does there.

    ``kept`` and ``removed`` count documents after and by the step; ``redundant`` those that
    fail its filter but went earlier; ``unique_fails`` those that fail no other filter;
    ``good_lost`` and ``toxic_lost`` removed ones labelled so. ``shapley`` adds up what the
    filter removes over all orders. Documents are counted by the set of filters they fail
    first; everything else is computed from these few counts per part.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counts = staged(failures.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")),
        "counts")

    everything = 1 << len(FILTERS)
    pairs = counts.withColumn("pair", F.explode(F.sequence(F.lit(0), F.lit(len(FILTERS) * everything - 1)))) \
        .withColumns({"filter": F.expr(f"shiftleft(1, cast(pair div {everything} as int))"),
                      "before": F.col("pair") % everything}).where("before & filter = 0")
    fails, gone = F.expr("failed & filter <> 0"), F.expr("failed & before <> 0")

    def total(column: str, condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    steps = pairs.groupBy("part", "filter", "before").agg(
        total("n", ~fails & ~gone).alias("kept"), total("n", fails & ~gone).alias("removed"),
        total("n", fails & gone).alias("redundant"),
        total("n", F.expr("failed = filter")).alias("unique_fails"),
        total("good", fails & ~gone).alias("good_lost"), total("toxic", fails & ~gone).alias("toxic_lost"))
    orders = failures.sparkSession.createDataFrame(
        _orders(), "filter_order string, step int, filter int, before int")
    all_orders = Window.partitionBy("part", "filter")
    return steps.join(F.broadcast(orders), ["filter", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
        "toxic_lost", F.sum("removed").over(all_orders).alias("shapley"))
