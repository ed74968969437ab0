"""Near-duplicate documents by circulant MinHash.

A MinHash coordinate is the smallest place that a permutation gives to a document's
shingles; two documents agree in one with a chance equal to their Jaccard similarity. Here
one permutation scatters the shingles over a circle and a second one, turned by one more
step for each coordinate, orders them: two permutations give the whole signature.

Coordinates are grouped in bands. Documents that agree in a whole band are candidates, and
links are confirmed on the full sets. Documents that share a band value are first compared
with the one of them that has the smallest id. Pairs that this leaves in different
components are compared if their differences from that document allow a link, so that
large groups do not cost all their pairs and no link between components is lost. A pair with a similarity of exactly 0.8 shares no band with a chance
of about 3 in 100,000, more similar pairs with a far smaller one.

Odd rows: texts that are NULL or without words are linked with nothing. Rows that share an
id are judged one by one. A row without an id links like any other; its component has the
smallest id found in it, or NULL if there is none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.shingles import mix, shingle_sets
from eventlake.operators.graph import connected_components
from eventlake.session import staged

SHINGLE = 4
BANDS, ROWS = 20, 4
PERCENT = 80
# Members of one band value that are compared with the others in one task.
BLOCK = 1000
# A band value or set is frequent if it holds more than this share of all rows.
FREQUENT = 1 / 1000
_LAST = (1 << 63) - 1


def _permuted(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """``size`` MinHash coordinates of a set of 64-bit hashes, which is not empty."""
    # The first permutation: hashes are already scattered, their upper half is the place.
    place = (mix(shingles, 3) >> np.uint64(32)).astype(np.uint32)
    turns = np.arange(size, dtype=np.uint32)[:, None]
    least = np.full(size, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(place), 4096):
        np.minimum(least, _permuted(place[None, start:start + 4096] + turns).min(1), out=least)
    return least


_FACTORS = mix(np.arange(ROWS, dtype=np.uint64), 4) | np.uint64(1)


def _bands(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit value per band; bands of different numbers have different values."""
    rows = coordinates.reshape(BANDS, ROWS).astype(np.uint64)
    return mix((rows * _FACTORS).sum(1) + mix(np.arange(BANDS, dtype=np.uint64), 5))


def _hashed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")


def _signed(docs: DataFrame) -> DataFrame:
    """Per row: id, hash of the text, size of the set, its 128-bit digest and its band values."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands = [], [], []
            for s in shingle_sets(batch.column(2), SHINGLE):
                sizes.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                bands.append(_bands(signature(s)).view(np.int64) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                 pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "digest", "bands"])

    return _hashed(docs).mapInArrow(
        signed, "doc_id long, text_hash long, n_shingles long, digest binary, bands array<long>")


def join_groups(rows: DataFrame, groups: DataFrame, key: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``groups`` (one row per key, with its row count ``n``).

    Frequent keys, of which there are at most ``1 / FREQUENT``, are broadcast: their rows
    stay where they are instead of meeting in one task.
    """
    frequent = groups.where(F.col("n") > total * FREQUENT)
    rare = groups.where(F.col("n") <= total * FREQUENT)
    return rows.join(F.broadcast(frequent), key).unionByName(rows.join(rare, key)).drop("n")


def _texts(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """One text of each class, found by the id and hash of its ``first`` row."""
    wanted = classes.select(F.col("v").alias("digest"), F.col("first.doc_id").alias("id"), F.col("first.text_hash").alias("h"))
    found = _hashed(docs).join(wanted, F.expr("doc_id <=> id and text_hash = h"))
    return found.groupBy("doc_id", "text_hash").agg(
        F.first("digest").alias("digest"), F.first("text").alias("text")).select("digest", "text")


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with whether their full sets are similar enough to be ``linked``, how
    many shingles they have in ``common``, and which of b are not in a (``new``)."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, common, new = [], [], []
            for x, y in zip(shingle_sets(batch.column(2), SHINGLE),
                            shingle_sets(batch.column(3), SHINGLE)):
                new.append(np.setdiff1d(y, x, assume_unique=True).view(np.int64))
                both = len(y) - len(new[-1])
                common.append(both)
                linked.append(100 * both >= PERCENT * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(linked, pa.bool_()), pa.array(common, pa.int64()),
                 pa.array(new, pa.list_(pa.int64()))], ["a", "b", "linked", "common", "new"])

    joined = pairs.join(texts.select(F.col("digest").alias("a"), F.col("text").alias("x")), "a") \
        .join(texts.select(F.col("digest").alias("b"), F.col("text").alias("y")), "b")
    return joined.select("a", "b", "x", "y").mapInArrow(
        compared, "a binary, b binary, linked boolean, common long, new array<long>")


def _led(members: DataFrame, total: int) -> DataFrame:
    """Each member of a group (``key``, ``v``, ``id``) with the group's first one: (a, b).

    The row with the smallest id comes first; it is likely the original of its copies.
    """
    at = F.struct(F.coalesce("id", F.lit(_LAST)), F.col("v").alias("v"))
    groups = staged(members.groupBy("key").agg(F.count("*").alias("n"), F.min(at)["v"].alias("a"))
                    .where("n > 1"), "groups")
    return join_groups(members, groups, "key", total).where("a <> v") \
        .select("a", F.col("v").alias("b")).distinct()


def _mixed(members: DataFrame, total: int) -> DataFrame:
    """The members (``key``, ``v``, ``label``, ``at``) of groups that several components share,
    with the group's ``size`` and the smallest label in it as ``main``."""
    groups = staged(members.groupBy("key").agg(
        F.count("*").alias("n"), F.min("label").alias("main"), F.max("label").alias("last"))
        .where("main <> last").select("key", "n", "main", F.col("n").alias("size")), "mixed")
    return staged(join_groups(members, groups, "key", total), "members")


def _rarest(members: DataFrame) -> DataFrame:
    """Of the groups of each member, one for each shingle that its lead lacks, those in which
    it can meet a similar document first.

    A document similar to another shares all but a fifth of its shingles with it. So when both
    go through theirs in one order, at most that many come before the first that they share.
    Going from rare to frequent ones, passages that many different documents quote come last
    and make no pairs. Shingles whose group lies in one component are the first of all.
    """
    own = Window.partitionBy("at.lead", "v")
    return members.withColumn("rank", F.row_number().over(own.orderBy("size", "key"))) \
        .withColumn("groups", F.count("*").over(own)) \
        .where(f"at.n - at.common - groups + rank - 1 <= at.n * {100 - PERCENT} div 100").drop("rank", "groups")


def _across(mixed: DataFrame, may_link: str) -> DataFrame:
    """Pairs (a, b) within a group that lie in different components and fulfil ``may_link``.

    ``mixed`` comes from ``_mixed``; the condition sees the struct ``at`` of both as ``x`` and
    ``y``. Members outside one of the group's components are compared with all others, block
    by block, so that no task holds all pairs of a large group.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    left = mixed.where("label <> main").select(
        "key", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.col("v").alias("a"),
        F.col("label").alias("l_a"), F.col("at").alias("x"))
    right = mixed.select(
        "key", F.pmod(F.xxhash64("v"), blocks).cast("int").alias("block"), F.col("v").alias("b"),
        F.col("label").alias("l_b"), F.col("at").alias("y"))
    return left.join(right, ["key", "block"]).where((F.col("l_a") != F.col("l_b")) & F.expr(may_link)) \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


# Two documents with the same first lead are compared among the documents of that one only.
_HERE = "(x.first <> y.first or x.first = x.lead)"
# The most that two sets can share, by how much of each is in their lead and how much is not.
_SHARED = "(least(x.common, y.common) + least(x.n - x.common, y.n - y.common))"
_SIZES = f"{_HERE} and 100 * {_SHARED} >= {PERCENT} * (x.n + y.n - {_SHARED})"
# Sets that share only shingles of a third one can be, by how many they share with it.
_THROUGH_LEAD = f"""{_HERE} and 100 * least(x.common, y.common)
    >= {PERCENT} * (x.n + y.n - least(x.common, y.common))"""


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_shingles``, ``component_id`` and ``kept``.

    Links join texts whose sets of four-word shingles have a Jaccard similarity of 0.8 or
    more; ``component_id`` is the smallest id that links lead to. The row with that id is
    the one to keep; rows without words, or in a component without ids, are all kept.
    """
    rows = staged(_signed(docs), "signatures")
    # Rows with equal sets are one class from here on.
    classes = staged(rows.where("n_shingles > 0").groupBy("digest").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("component_id"),
        F.min(F.struct("doc_id", "text_hash")).alias("first"),
        F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "classes")
    total = classes.count() * BANDS

    members = classes.select(F.explode("bands").alias("key"), F.col("digest").alias("v"),
                             F.col("component_id").alias("id"))
    pairs = staged(_led(members, total), "pairs")
    found = staged(pairs.select(F.explode(F.array("a", "b")).alias("v")).distinct(), "found")
    sizes = classes.select(F.col("digest").alias("v"), "n_shingles", F.col("component_id").alias("id"), "first") \
        .join(found, "v", "left_semi")
    texts = staged(_texts(docs, sizes), "texts")
    stars = staged(_compared(pairs, texts), "stars")

    def components(links: DataFrame) -> DataFrame:
        return connected_components(found, links.where("linked").select(
            F.col("a").alias("src"), F.col("b").alias("dst")))

    # Two documents with one lead that are still apart are similar only if they share
    # shingles that the lead lacks, or nearly all others.
    led = stars.select(F.col("a").alias("lead"), F.col("b").alias("v"), "common", "new") \
        .join(sizes.select("v", "id", F.col("n_shingles").alias("n")), "v")
    leads = sizes.select(F.col("v").alias("lead"), F.coalesce("id", F.lit(_LAST)).alias("lead_id"))
    first = led.join(leads, "lead").groupBy("v").agg(F.min(F.struct("lead_id", "lead"))["lead"].alias("first"))
    mixed = led.join(components(stars), "v").join(first, "v").withColumn(
        "at", F.struct("n", "common", "lead", "first"))
    several = mixed.groupBy("lead").agg(F.min("label").alias("x"), F.max("label").alias("y")) \
        .where("x <> y").select("lead")
    mixed = staged(mixed.join(several, "lead", "left_semi"), "led")
    new = mixed.select(F.explode("new").alias("new"), "lead", "v", "id", "at") \
        .select(F.xxhash64("lead", "new").alias("key"), "v", "id", "at")
    links = stars.select("a", "b", "linked").union(
        staged(_compared(_led(new, total), texts), "links").select("a", "b", "linked"))
    parts = components(links)
    inside = mixed.where(f"100 * common >= {PERCENT} * n").select(F.xxhash64("lead").alias("key"), "v", "at")
    rest = _across(_rarest(_mixed(new.join(parts, "v"), total)), _SIZES).union(
        _across(_mixed(inside.join(parts, "v"), total), _THROUGH_LEAD)).distinct()
    parts = components(links.union(staged(_compared(rest, texts), "links").select("a", "b", "linked")))

    # Only classes with links need another id than their own smallest one.
    labelled = classes.select(F.col("digest").alias("v"), "component_id").join(parts, "v")
    ids = labelled.groupBy("label").agg(F.count("*").alias("n"), F.min("component_id").alias("least"))
    least = join_groups(parts, ids, "label", total).select(F.col("v").alias("digest"), "least")
    components = staged(classes.join(least, "digest", "left").select(
        "digest", "n", F.coalesce("least", "component_id").alias("component_id")), "components")
    full = join_groups(rows.where("n_shingles > 0").select("doc_id", "n_shingles", "digest"), components,
                       "digest", rows.count())
    empty = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return full.drop("digest").unionByName(empty).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
