"""Graph operators on DataFrames: co-occurrence pairs, connected components and
PageRank. Iterations run as Spark jobs; each round is written to a small table
under the session's checkpoint folder, which cuts lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from eventlake.session import new_run_dir, staged


def co_occurrence(memberships: DataFrame, group: str, item: str,
                  max_items: int = 1000) -> DataFrame:
    """Unordered pairs of different items sharing a group, with the groups counted.

    ``item`` may be a struct; ``item_a`` is the smaller of the pair. A group's
    distinct items are split into ``ceil(items / max_items)`` chunks by a hash of
    the item, and chunk pairs (i <= j) are joined on (group, i, j): every pair of
    a group is made exactly once, in the block of its two chunks, and no join key
    carries more than ``max_items`` squared pairs however large a group grows.
    Groups under ``max_items`` items are a single block (a plain self-join).
    """
    m = memberships.select(group, item).distinct()
    sizes = m.groupBy(group).agg(
        F.ceil(F.count(F.lit(1)) / max_items).cast("int").alias("_c"))
    m = m.join(sizes, group).withColumn("_k", F.pmod(F.xxhash64(item), F.col("_c")).cast("int"))
    left = m.select(group, F.col(item).alias("a"), F.col("_k").alias("ci"),
                    F.explode(F.sequence(F.col("_k"), F.col("_c") - 1)).alias("cj"))
    right = m.select(group, F.col(item).alias("b"), F.col("_k").alias("cj"),
                     F.explode(F.sequence(F.lit(0), F.col("_k"))).alias("ci"))
    met = left.join(right, [group, "ci", "cj"])
    # Across two chunks each pair meets once; inside a chunk both orders meet.
    pairs = met.filter((F.col("ci") < F.col("cj")) | (F.col("a") < F.col("b"))).select(
        F.least("a", "b").alias("item_a"), F.greatest("a", "b").alias("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("groups"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex (column ``v``) with the smallest vertex of its component.

    ``edges`` has columns ``src`` and ``dst``. Each round points every vertex at its
    smallest neighbour, follows these pointers to their ends by doubling, and contracts
    the edges to those ends. At least half of the vertices that still have edges vanish
    in a round, so long chains take few rounds. Rounds are written to the session's
    shared folder.
    """
    step = edges.where("src <> dst").select("src", "dst")
    labels = staged(vertices.select("v", F.col("v").alias("label")), "labels")
    while True:
        step = staged(step.union(step.select("dst", "src")).distinct(), "edges")
        if step.isEmpty():
            return labels
        ends = staged(step.groupBy(F.col("src").alias("v")).agg(F.min("dst").alias("end"))
                      .select("v", F.least("v", "end").alias("end")), "ends")
        while True:
            further = ends.select(F.col("v").alias("end"), F.col("end").alias("next"))
            jumped = staged(ends.join(further, "end").select(
                "v", F.col("next").alias("end"), (F.col("next") < F.col("end")).alias("moved")), "ends")
            ends = jumped.drop("moved")
            if jumped.where("moved").isEmpty():
                break
        labels = staged(labels.join(ends.withColumnRenamed("v", "label"), "label", "left").select(
            "v", F.coalesce("end", "label").alias("label")), "labels")
        step = step.join(ends.select(F.col("v").alias("src"), F.col("end").alias("a")), "src") \
            .join(ends.select(F.col("v").alias("dst"), F.col("end").alias("b")), "dst") \
            .where("a <> b").select(F.col("a").alias("src"), F.col("b").alias("dst"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_rounds: int = 1000) -> DataFrame:
    """PageRank over weighted edges (``src``, ``dst``, ``weight``).

    Out-links are followed in proportion to weight; a vertex without out-links
    spreads its rank uniformly; scores sum to 1. Iterates until the total absolute
    change of a round is below ``tol``. Each round's ranks are written as a small
    Parquet table under a fresh folder of the session's checkpoint directory and
    read back, so the plan never grows and a lost executor costs one round.
    """
    spark = edges.sparkSession
    folder = new_run_dir(spark, "pagerank")
    nodes = edges.select(F.col("src").alias("v")).union(edges.select(F.col("dst").alias("v"))) \
        .distinct()
    out_w = edges.groupBy(F.col("src").alias("v")).agg(F.sum("weight").alias("out_w"))
    links_path = f"{folder}/links"
    edges.join(out_w.withColumnRenamed("v", "src"), "src") \
        .select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p")) \
        .write.parquet(links_path)
    links = spark.read.parquet(links_path)
    start = nodes.join(out_w, "v", "left").select("v", F.col("out_w").isNull().alias("dangling"))
    start_path = f"{folder}/round=0"
    start.write.parquet(start_path)
    ranks = spark.read.schema(start.schema).parquet(start_path)
    n = ranks.count()
    ranks = ranks.withColumn("rank", F.lit(1.0 / n))
    round_schema = ranks.select("v", "rank", "dangling").schema
    with_delta = StructType(round_schema.fields + [StructField("delta", DoubleType())])
    dangling = ranks.agg(F.sum(F.when(F.col("dangling"), F.col("rank")))).first()[0] or 0.0
    for i in range(1, max_rounds + 1):
        r = ranks.select(F.col("v").alias("src"), "rank")
        contrib = links.join(r, "src") \
            .groupBy(F.col("dst").alias("v")).agg(F.sum(F.col("p") * F.col("rank")).alias("c"))
        new_rank = F.lit((1 - damping) / n + damping * dangling / n) \
            + damping * F.coalesce("c", F.lit(0.0))
        path = f"{folder}/round={i}"
        (ranks.join(contrib, "v", "left")
            .select("v", new_rank.cast("double").alias("rank"), "dangling",
                    F.abs(new_rank - F.col("rank")).alias("delta"))
            .write.parquet(path))
        written = spark.read.schema(with_delta).parquet(path)
        # One pass over the small round table: its change and the next dangling mass.
        got = written.agg(F.sum("delta").alias("d"),
                          F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("m")).first()
        ranks = written.drop("delta")
        dangling = got["m"] or 0.0
        if got["d"] < tol:
            return ranks.select("v", "rank")
    raise RuntimeError(f"ranks still change by {got['d']:.3g} after {max_rounds} rounds")
