"""Joining documents whose sets of five-word shingles are similar (Jaccard).

Two sets with a Jaccard similarity of at least t differ in few shingles of either. So if
each set is put in one global order, they share a shingle among the first
``n - ceil(t * n) + 1`` of each ("prefix"). This holds for every order, so candidates are
found by a common prefix shingle in a first order and must also have one in others,
before their whole sets are compared. All orders put shingles that many documents share
last, which keeps boilerplate out of the prefixes.

Equal sets are one class from the start. Within the documents of a common prefix
shingle not every pair is compared: all are compared with one of them first, and only
pairs that this leaves in different components are looked at one by one. No link between
components is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.shingles import mix, shingle_sets
from eventlake.operators.graph import connected_components
from eventlake.session import staged

# Shingles put last in all orders. The bound only steers how many candidates there are.
COMMON_SHINGLES = 1 << 17
# A shingle is reported as common from so many of the documents that a task holds at once.
COMMON_FROM = 4
ORDERS = 3


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles found in many documents, rarest first, from all documents.

    Tasks report shingles that repeat within the texts of one Arrow batch, which any
    shingle in more documents than there are batches does.
    """
    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(0)))
            found, n = np.unique(np.concatenate(sets), return_counts=True) if sets else ([], [])
            if len(found):
                often = n >= COMMON_FROM
                yield pa.RecordBatch.from_arrays(
                    [_signed(found[often]), pa.array(n[often])], ["shingle", "n"])

    rows = docs.select("text").mapInArrow(repeated, "shingle long, n long") \
        .groupBy("shingle").agg(F.sum("n").alias("n")) \
        .orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).select("shingle").toArrow()
    return rows.column(0).to_numpy().view(np.uint64)[::-1].copy()


class Orders:
    """Prefixes of shingle sets in several global orders that end with the common shingles."""

    def __init__(self, common: np.ndarray, similarity: float):
        by_value = np.argsort(common)
        self.common, self.rank, self.similarity = common[by_value], by_value, similarity

    def prefix(self, shingles: np.ndarray, order: int) -> np.ndarray:
        size = len(shingles) - int(np.ceil(self.similarity * len(shingles) - 1e-9)) + 1
        if not len(self.common):
            return shingles[np.argsort(mix(shingles, order))[:size]]
        place = np.minimum(np.searchsorted(self.common, shingles), len(self.common) - 1)
        is_common = self.common[place] == shingles
        rare = shingles[~is_common]
        first = rare[np.argsort(mix(rare, order))[:size]]
        if len(first) == size:
            return first
        last = shingles[is_common][np.argsort(self.rank[place[is_common]])]
        return np.concatenate([first, last[:size - len(first)]])


def _signatures(docs: DataFrame, orders: Orders) -> DataFrame:
    """Per row: id, size of the set, a 128-bit digest of the set and its first prefix."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, prefixes = [], [], []
            for s in shingle_sets(batch.column(1)):
                sizes.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                prefixes.append(orders.prefix(s, 0) if len(s) else s)
            ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.uint64), *prefixes])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), _signed(flat))],
                ["doc_id", "n_shingles", "digest", "prefix"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        signed, "doc_id long, n_shingles long, digest binary, prefix array<long>")


def _may_link(a: Column, b: Column, similarity: float) -> Column:
    """Whether two documents may be linked, judged at a shingle that both have.

    ``place`` is its place in the order. At the first common shingle all earlier ones are
    in one of the sets only, which bounds the similarity.
    """
    either = F.greatest(a["n_shingles"] + b["place"], b["n_shingles"] + a["place"])
    return F.least(a["n_shingles"] - a["place"], b["n_shingles"] - b["place"]) >= similarity * either - 1e-6


def _compared(pairs: DataFrame, texts: DataFrame, orders: Orders) -> DataFrame:
    """``pairs`` (a, b) with their ``distance`` and whether they are ``linked``.

    Sets without a common prefix shingle in every order are not compared; their distance
    is NULL.
    """
    percent = round(100 * orders.similarity)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = []
            for x, y in zip(shingle_sets(batch.column(2)), shingle_sets(batch.column(3))):
                if all(len(np.intersect1d(orders.prefix(x, k), orders.prefix(y, k), True))
                       for k in range(1, ORDERS)):
                    both = len(np.intersect1d(x, y, True))
                    either = len(x) + len(y) - both
                    distances.append((1 - both / either, 100 * both >= percent * either))
                else:
                    distances.append((None, False))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([d for d, _ in distances], pa.float64()),
                 pa.array([x for _, x in distances], pa.bool_())], ["a", "b", "distance", "linked"])

    joined = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("x")), "a") \
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("y")), "b")
    return joined.select("a", "b", "x", "y").mapInArrow(
        compared, "a long, b long, distance double, linked boolean")


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links lead to; ``similarity`` is a whole
    number of hundredths. Texts without words are linked with nothing. Rows that share an
    id are one document with several texts. A row without an id gets the component of an
    equal text that has one, or else NULL.
    """
    orders = Orders(common_shingles(docs), similarity)
    rows = staged(_signatures(docs, orders), "signatures")
    classes = staged(rows.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("v")),
                     "classes")
    firsts = rows.join(classes, "digest").where("doc_id = v")

    # Of the documents with a common prefix shingle the one with the smallest id leads.
    places = firsts.select(F.posexplode("prefix").alias("place", "shingle"), "v",
                           F.struct("n_shingles", "place").alias("at"))
    group = Window.partitionBy("shingle").orderBy("v")
    met = staged(places.select(
        "shingle", "v", "at", F.first("v").over(group).alias("lead"),
        F.first("at").over(group).alias("lead_at"), F.lead("v").over(group).alias("next"))
        .where("next is not null or lead <> v").drop("next"), "met")
    found = met.select(F.col("v").alias("doc_id")).distinct()
    texts = staged(docs.select(F.col("doc_id").cast("long"), "text")
                   .join(found, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")
    pairs = met.where((F.col("lead") != F.col("v"))
                      & _may_link(F.col("at"), F.col("lead_at"), similarity)) \
        .select(F.col("lead").alias("a"), F.col("v").alias("b")).distinct()
    stars = staged(_compared(pairs, texts, orders), "stars")
    links = stars.where("linked").select(F.col("a").alias("src"), F.col("b").alias("dst"))
    # The texts of one id belong together.
    links = links.union(rows.where("doc_id is not null and n_shingles > 0").join(classes, "digest")
                        .where("doc_id <> v").join(found, "doc_id", "left_semi")
                        .select(F.col("v").alias("src"), F.col("doc_id").alias("dst")))
    vertices = classes.where("v is not null").select("v").distinct()
    parts = connected_components(vertices, links)

    # Pairs of different components that share a prefix shingle. By the triangle
    # inequality two documents whose distances to their leader differ by more than a link
    # allows are not linked.
    known = stars.select(F.col("a").alias("lead"), F.col("b").alias("v"), "distance")
    split = met.join(parts, "v")
    mixed = split.groupBy("shingle").agg(F.min("label").alias("x"), F.max("label").alias("y")) \
        .where("x <> y").select("shingle")
    left = staged(split.where("v <> lead").join(mixed, "shingle").join(known, ["lead", "v"], "left")
                  .select("shingle", "v", "at", "label", "distance"), "mixed")
    a, b = left.alias("a"), left.alias("b")
    near = F.coalesce(F.abs(F.col("a.distance") - F.col("b.distance")) <= 1 - similarity + 1e-9,
                      F.lit(True))
    rest = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.v") < F.col("b.v"))
                  & (F.col("a.label") != F.col("b.label")) & near
                  & _may_link(F.col("a.at"), F.col("b.at"), similarity)) \
        .select(F.col("a.v").alias("a"), F.col("b.v").alias("b")).distinct()
    more = staged(_compared(rest, texts, orders), "rest").where("linked") \
        .select(F.col("a").alias("v"), "b")
    # Links between components join them.
    ends = more.join(parts, "v").select(F.col("label").alias("src"), F.col("b").alias("v")) \
        .join(parts, "v").select("src", F.col("label").alias("dst"))
    merged = connected_components(parts.select(F.col("label").alias("v")).distinct(), ends)
    final = parts.join(merged.select(F.col("v").alias("label"), F.col("label").alias("component_id")),
                       "label").select("v", "component_id")
    by_digest = classes.join(final, "v", "left").select("digest", "component_id")
    return rows.join(by_digest, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id"))
        .otherwise(F.col("component_id")).alias("component_id"))
