"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binlake.llm.common import stored


def connected_components(spark: SparkSession, links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node that has a link to another; ``root`` is the smallest node of its component.

    Links are turned into stars around ever smaller nodes: first every node's larger neighbours are linked to the
    smallest node it knows, then its smaller ones. The rounds grow with the logarithm of the longest path. Each round is
    written, so lost executors cost no more than that round.
    """
    down = F.when(F.col(a) > F.col(b), F.struct(F.col(a).alias("node"), F.col(b).alias("root"))).otherwise(
        F.struct(F.col(b).alias("node"), F.col(a).alias("root")))
    edges = stored(spark, links.where(F.col(a) != F.col(b)).select(down.alias("e")).select("e.*").distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges
        state = now
        # Larger neighbours of each node go to the smallest of the node and its neighbours.
        least = edges.groupBy(F.col("node").alias("via")).agg(F.min("root").alias("least"))
        lifted = edges.join(least, F.col("root") == F.col("via"), "left").select("node", F.coalesce("least", "root").alias("root"))
        # Smaller neighbours of each node, and the node, go to the smallest of them.
        smallest = lifted.groupBy(F.col("node").alias("of")).agg(F.min("root").alias("least"))
        joined = lifted.join(smallest, F.col("node") == F.col("of"))
        merged = joined.where(F.col("root") > F.col("least")).select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = stored(spark, merged.union(smallest.select("of", "least")).distinct(), "links")
