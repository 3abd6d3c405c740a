"""Connected components of large graphs by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import shared_dir


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``.

    ``component`` is the smallest node that can be reached.  Alternates two
    steps until nothing changes: link every larger neighbour to the smallest
    one, then every smaller neighbour.  Each round is a checkpoint, so a lost
    executor costs no more than one round.  Edges with a null end and loops
    are ignored.
    """
    context = edges.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(edges.sparkSession))
    links = (edges.where("a is not null and b is not null and a <> b")
             .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .distinct().checkpoint())
    before = None
    while True:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("lowest"))
        larger = (both.join(lowest, "node").where("other > node")
                  .select(F.col("other").alias("high"), F.col("lowest").alias("low")).distinct())
        root = larger.groupBy("high").agg(F.min("low").alias("root"))
        links = (larger.join(root, "high").where("low <> root")
                 .select(F.col("low").alias("high"), F.col("root").alias("low"))
                 .union(root.select("high", F.col("root").alias("low")))
                 .distinct().checkpoint())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == before:
            lows = links.select(F.col("low").alias("node"), F.col("low").alias("component"))
            return links.select(F.col("high").alias("node"),
                                F.col("low").alias("component")).union(lows.distinct())
        before = now
