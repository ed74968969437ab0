"""Finding benchmark items inside documents (decontamination), in DataFrame operations.

A short item makes up little of a long document, so the two are not similar as wholes;
what counts is how much of the item the document contains. Items are partitioned by size.
Each is represented by its shingles of smallest hash (a MinHash sample), just enough of
them for its partition that a document containing the required share of the item must
contain one. Documents are searched for these few shingles only. What they find is then
verified on all shingles, word by word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.common import own_prefix, words_of
from eventlake.session import staged

SHINGLE_WORDS = 5
# A word or two on their own stand in many documents and are no sign of a leak.
SHORTEST = 3


def _shingles(texts: DataFrame, *keys: str, short: tuple[int, ...] = ()) -> DataFrame:
    """A row per shingle of ``text`` with its words in ``w``; shorter texts are one shingle.

    Shingles of each length in ``short`` are added to those of five words.
    """
    words = texts.select(*keys, words_of(F.lower("text")).alias("words"))
    shifted = [F.slice("words", F.lit(1 + k), F.greatest(F.size("words"), F.lit(1))).alias(f"w{k}")
               for k in range(SHINGLE_WORDS)]
    rows = words.select(*keys, F.posexplode(F.arrays_zip(*shifted)).alias("at", "w"))
    whole = (F.col("at") == 0) | F.col(f"w.w{SHINGLE_WORDS - 1}").isNotNull()
    if short:
        cut = [F.when(F.col(f"w.w{n - 1}").isNotNull(), F.struct(*(
            (F.col(f"w.w{k}") if k < n else F.lit(None).cast("string")).alias(f"w{k}")
            for k in range(SHINGLE_WORDS)))) for n in short]
        rows = rows.select(*keys, F.explode(F.array_compact(F.array(F.when(whole, F.col("w")), *cut))).alias("w"))
    else:
        rows = rows.where(whole)
    return rows.select(*keys, "w", F.xxhash64(*(f"w.w{k}" for k in range(SHINGLE_WORDS))).alias("h"))


def find_leaks(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """Pairs of documents and the items they contain: doc_id, text_hash, item_id, containment.

    ``docs`` has doc_id and text, ``items`` item_id and text. A document contains an item
    if it has at least ``containment`` of the item's distinct five-word shingles, in lower
    case. Items of three or four words must stand in it word by word; shorter ones only match
    documents that hold nothing else. ``text_hash`` (xxhash64 of the text) tells texts of the same or of no id apart;
    equal rows give one row. Texts without words contain nothing and are contained nowhere.
    """
    percent = round(100 * containment)
    parts = staged(_shingles(items, "item_id").distinct(), "items")
    # Which lengths from SHORTEST to four words the items have: two numbers at most.
    length = sum(F.col(f"w.w{k}").isNotNull().cast("int") for k in range(SHINGLE_WORDS))
    lengths = parts.select(length.alias("n")).where(F.col("n").between(SHORTEST, SHINGLE_WORDS - 1)).distinct()
    short = tuple(sorted(r["n"] for r in lengths.collect()))
    by_item = Window.partitionBy("item_id")
    # All items from 2**k to 2**(k+1)-1 shingles have samples of the same size: one more
    # than may be missing from the largest.
    largest = F.pow(F.lit(2), F.floor(F.log2("size")) + 1) - 1
    sample = staged(parts.select(
        "item_id", "h", F.count("*").over(by_item).alias("size"),
        F.row_number().over(by_item.orderBy("h")).alias("rank"))
        .where(F.col("rank") <= F.floor((100 - percent) * largest / 100) + 1)
        .select("item_id", "h"), "sample")

    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    found = staged(_shingles(keyed, "doc_id", "text_hash", short=short).select("doc_id", "text_hash", "h")
                   .join(sample, "h").select("doc_id", "text_hash", "item_id").distinct(), "found")

    sizes = parts.groupBy("item_id").agg(F.count("*").alias("size"))
    wanted = found.select(F.col("doc_id").alias("d"), F.col("text_hash").alias("t")).distinct()
    texts = keyed.join(wanted, F.col("doc_id").eqNullSafe(F.col("d"))
                       & (F.col("text_hash") == F.col("t")), "left_semi")
    held = _shingles(texts, "doc_id", "text_hash", short=short).join(
        parts.select(F.col("item_id"), F.col("h"), F.col("w").alias("v")), "h").where("w = v") \
        .select("doc_id", "text_hash", "item_id", "h").distinct() \
        .groupBy("doc_id", "text_hash", "item_id").agg(F.count("*").alias("held"))
    s = sizes.select(F.col("item_id").alias("i"), "size")
    return held.join(s, F.col("item_id").eqNullSafe(F.col("i"))) \
        .where(100 * F.col("held") >= percent * F.col("size")) \
        .select("doc_id", "text_hash", "item_id", (F.col("held") / F.col("size")).alias("containment"))


def without_leaks(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """The rows of ``docs`` whose text contains no item."""
    leaks = staged(find_leaks(docs, items, containment).select("doc_id", "text_hash").distinct(), "leaks")
    own = own_prefix(docs)
    bad = leaks.select(F.col("doc_id").alias(f"{own}id"), F.col("text_hash").alias(f"{own}hash"))
    return docs.join(bad, F.col("doc_id").eqNullSafe(F.col(f"{own}id"))
                     & (F.xxhash64("text") == F.col(f"{own}hash")), "left_anti")
