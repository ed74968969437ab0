"""Removing runs of lines that occurred before, within or across documents.

All lines of all documents form one sequence of line numbers, with a break after each
document. Its suffixes are ranked by distributed prefix doubling: ranks by the first line
give ranks by the first two, these by the first four, and so on. Suffixes that agree in
their first m lines are one interval of the suffix array with a common prefix of m or
more; two overlapping ranks identify it for any m. In each such interval whose common
lines are long enough, the first suffix keeps them and the later ones lose them. Taken
over all starts and ends, these runs cover every maximal repeated run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.common import own_prefix, words_of
from eventlake.session import staged

# A document is known by its id and a hash of its text.
DOC = ["doc_id", "text_hash"]
WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def _ranked(keyed: DataFrame, *key: str) -> DataFrame:
    """Places whose ``key`` occurs more than once: DOC, at, and the ``rank`` of the key."""
    ranks = keyed.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").orderBy(*key) \
        .select(*key, F.monotonically_increasing_id().alias("rank"))
    return keyed.join(staged(ranks, "ranks"), [*key]).drop(*key)


def _doc_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))


def repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """The lines to delete: doc_id, text_hash and ``lines`` (an array; 0 is the first line).

    A line is listed if it lies in a run of lines with together ``min_words`` words or more
    that also starts at an earlier place, by document id and line. Lines of white space
    are no part of runs. Words are runs of anything but white space. Equal rows are one
    document; a missing id counts as the smallest one.
    """
    def numbered(x: Column, i: Column) -> Column:
        return F.struct(i.alias("line"), x.alias("x"))

    lines = docs.select(
        _doc_id().alias("doc_id"), F.xxhash64("text").alias("text_hash"),
        F.posexplode(F.filter(F.transform(F.split("text", "\n"), numbered),
                              lambda n: n["x"].rlike(WORD_CHARACTER))).alias("at", "n")) \
        .select(*DOC, "at", "n.line", F.md5("n.x").alias("id"), F.size(words_of(F.col("n.x"))).alias("words"))
    # Only lines that occur twice can be in a repeated run; the others break the sequence.
    places = staged(_ranked(lines, "id").dropDuplicates([*DOC, "at"]), "suffixes")

    # The shortest runs that are long enough, onwards from each line and back from it.
    # As each line has a word, a run has ``min_words`` lines at most.
    def length(near: Window) -> Column:
        sums = F.aggregate(F.collect_list("words").over(near), F.struct(
            F.lit(0).alias("words"), F.lit(0).alias("n")), lambda s, w: F.when(
                s["words"] >= min_words, s).otherwise(F.struct(
                    (s["words"] + w).alias("words"), (s["n"] + 1).alias("n"))))
        return F.when(sums["words"] >= min_words, sums["n"])

    in_doc = Window.partitionBy(*DOC).orderBy("at")
    joined = Window.partitionBy(*DOC, "stretch").rowsBetween(0, min_words - 1)
    sized = places.withColumn("stretch", F.col("at") - F.row_number().over(in_doc)).select(
        *DOC, "at", length(joined.orderBy("at")).alias("on"),
        length(joined.orderBy(F.desc("at"))).alias("back"))
    runs = staged(sized.select(*DOC, "at", F.col("on").alias("m")).union(
        sized.select(*DOC, F.col("at") - F.col("back") + 1, "back")).where("m is not null").distinct(), "runs")

    # A run of m lines is known by the ranks of its first and its last 2**k lines, where
    # 2**k is the largest power of two up to m.
    longest = runs.agg(F.max("m")).first()[0] or 0
    level, span, named = places.select(*DOC, "at", "rank"), 1, []
    while span <= longest:
        last = level.select(*DOC, F.col("at").alias("last"), F.col("rank").alias("end"))
        named.append(runs.where(F.col("m").between(span, 2 * span - 1))
                     .withColumn("last", F.col("at") + F.col("m") - span)
                     .join(level, [*DOC, "at"]).join(last, [*DOC, "last"])
                     .select(*DOC, "at", "m", "rank", "end"))
        if 2 * span <= longest:
            pairs = level.withColumn("last", F.col("at") + span).join(last, [*DOC, "last"]).drop("last")
            level = staged(_ranked(pairs.withColumnRenamed("rank", "start"), "start", "end"), "suffixes")
        span *= 2
    if not named:
        return places.groupBy(*DOC).agg(F.collect_set("line").alias("lines")).limit(0)
    known = staged(reduce(DataFrame.union, named), "intervals")
    key, place = ["m", "rank", "end"], F.struct(*DOC, "at")
    later = known.join(known.groupBy(*key).agg(F.min(place).alias("first")), key).where(place > F.col("first"))
    return later.select(*DOC, F.explode(F.sequence("at", F.col("at") + F.col("m") - 1)).alias("at")) \
        .distinct().join(places, [*DOC, "at"]).groupBy(*DOC).agg(F.collect_set("line").alias("lines"))


def without_repeats(docs: DataFrame, min_words: int = 50, deleted: str = "n_deleted") -> DataFrame:
    """``docs`` without the lines of :func:`repeated_lines`, and the number of lines deleted.

    Every row stays; a text whose lines are all deleted is empty. An input column named
    ``deleted`` is replaced.
    """
    docs = docs.drop(deleted)
    own = own_prefix(docs)
    cut = staged(repeated_lines(docs, min_words), "deleted").select(
        F.col("doc_id").alias(own + "id"), F.col("text_hash").alias(own + "hash"),
        F.col("lines").alias(own + "lines"))
    # One plan for every size: texts meet their deletions by a shuffle.
    joined = docs.join(cut.hint("merge"), (_doc_id() == F.col(own + "id"))
                       & (F.xxhash64("text") == F.col(own + "hash")), "left")
    gone, split = F.col(own + "lines"), F.col(own + "split")
    joined = joined.withColumn(own + "split", F.when(gone.isNotNull(), F.split("text", "\n")))
    kept = F.array_except(F.sequence(F.lit(0), F.size(split) - 1), gone)
    text = F.when(gone.isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(split, i)), "\n"))
    return joined.withColumn(own + "new", text).select(
        *(F.col(own + "new").alias(c) if c == "text" else c for c in docs.columns),
        F.coalesce(F.size(gone), F.lit(0)).alias(deleted))
