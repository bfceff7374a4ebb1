"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.staging import Stages


def components(edges: DataFrame, stages: Stages) -> DataFrame:
    """``node, root`` for each node of ``edges`` (``a, b``, long): root is the component's least node.

    Alternates two steps: every node passes its least neighbour to its larger neighbours, then
    to its smaller ones.  Stars with millions of arms are split by partial minima, and the
    number of rounds grows with the logarithm of the longest chain.  Each round is written to
    the shared folder.
    """
    both = lambda e: e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    state = lambda e: e.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first()
    now = stages.keep(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while before != (before := state(now)):
        near = both(now)
        least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stages.keep(large, "large-star")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").unionByName(least.select("a", F.col("m").alias("b")))
        now = stages.keep(small.distinct(), "small-star")
    return now.groupBy("a").agg(F.min("b").alias("root")).withColumnRenamed("a", "node").unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
