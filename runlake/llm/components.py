"""Connected components of a large graph by repeated star contraction.

Every step is a grouped minimum and a join, so no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from runlake.sinks.scratch import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _starred(edges: DataFrame, larger: bool) -> DataFrame:
    """Links each node's larger (or else its smaller) neighbours to its smallest neighbour."""
    around = _both_ways(edges)
    if not larger:
        around = around.filter("v < u")
    least = around.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    linked = around.join(least, "u")
    if larger:
        linked = linked.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        linked = linked.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.select("u", F.col("m").alias("v")))
    return linked.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` (the smallest node reachable) for every node of ``edges`` (``u``, ``v``).

    Nodes are comparable ids; loops and repeated edges do no harm, and nodes without an edge
    to another node are absent.  The number of steps grows with the logarithm of the size of
    the largest component.
    """
    edges = stored(edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .distinct(), "edges")
    mark = None
    while True:
        edges = stored(_starred(_starred(edges, larger=True), larger=False), "edges")
        # Unchanged edges are stars already: their count and hash stay the same from one step to the next.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        mark = now
