"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.operators.joins import join_statistics
from flowsight.session import saved


def connected_components(links: DataFrame, low: str, high: str) -> DataFrame:
    """(node, component) of every node that occurs in ``links``; the smallest node names it.

    Alternates the large-star and small-star steps: each node's neighbours are
    tied to their smallest one, which turns every component into a star around
    its smallest node after few passes.  Each pass is a minimum per node and a
    join that spreads busy keys, so a node with very many neighbours is no
    single task's work.
    Nodes may have any type that can be ordered.
    """
    edges = saved(links.select(F.greatest(low, high).alias("u"), F.least(low, high).alias("v"))
                  .filter("u <> v").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count("*").alias("__links"))
        large = join_statistics(both, least, ["u"], "__links").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = large.filter("u <> v").distinct()
        least = down.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("__links"))
        small = (join_statistics(down, least, ["u"], "__links").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))))
        edges = saved(small.filter("u <> v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
