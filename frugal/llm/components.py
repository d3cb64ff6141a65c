"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frugal.llm.common import stored


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Each neighbour ``v`` of ``u``, with the smallest of ``u`` and all its neighbours as ``low``."""
    lows = pairs.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    return pairs.join(lows, "u")


def component_roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (two columns): root is its component's smallest node.

    Two steps alternate until nothing changes.  The first moves the larger neighbours of each node to its
    smallest one, the second the node itself and its smaller neighbours.  Links never outgrow the input, and
    a node with many links is a partial aggregate and one side of a join, which can be split.
    """
    a, b = links.columns
    links = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct(),
                   "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        near = _to_smallest(larger)
        smaller = near.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            near.select("u", F.col("low").alias("v")))
        links = stored(smaller.where("u <> v").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
