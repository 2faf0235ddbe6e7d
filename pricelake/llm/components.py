"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of an edge table (``a long``, ``b long``) with the smallest node it is connected to.

    Every round links the larger neighbours of a node to its smallest neighbour
    (large star), then the smaller ones (small star); the graph turns into stars
    in about log(n) rounds.  A node's neighbours are never gathered: rounds are a
    minimum per node and a join.  Each round is checkpointed, so a lost executor
    costs one round.  Returns ``node, root``; loops (``a = b``) are ignored.
    """
    edges.sparkSession.sparkContext.setCheckpointDir(checkpoint_root(edges.sparkSession))

    def stars(pairs: DataFrame, larger: bool) -> DataFrame:
        if larger:
            pairs = pairs.union(pairs.select("b", "a"))
        least = pairs.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        linked = pairs.join(least, "a")
        if larger:
            return linked.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return (linked.select("b", "least", "a").select(
            F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
                              F.struct("a", F.col("least").alias("b")))).alias("e"))
                .select("e.a", "e.b"))

    def settle(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        pairs = pairs.filter("a != b").distinct().checkpoint()
        seen = pairs.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return pairs, tuple(seen)

    pairs, state = settle(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        pairs, after = settle(stars(stars(pairs, True), False))
        if after == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                pairs.select("b", "b").distinct())
        state = after
