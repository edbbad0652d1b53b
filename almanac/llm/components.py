"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.tables import written


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every node of the graph with the smallest node it is connected to.

    Returns `node` and `component`, both long, for each node that has an edge
    to another.  Each round hangs nodes onto lower neighbours, first across
    their higher and then across their lower neighbours, so the longest path
    shrinks geometrically.  Hubs are safe: a round aggregates one minimum per
    node and writes at most one row per edge.
    """
    e = (edges.select(F.col(left).cast("long").alias("u"), F.col(right).cast("long").alias("v"))
         .where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
         .distinct())
    state = None
    while True:
        e = written(e, "edges")
        seen = e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if seen[0] == 0 or seen == state:
            return e.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                e.select("v", "v").distinct())
        state = seen
        both = e.union(e.select("v", "u"))
        hung = (both.join(_lowest(both), "u").where("v > u")
                .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct())
        low = _lowest(hung)
        e = (hung.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
             .union(low.select("u", "low")).distinct())
