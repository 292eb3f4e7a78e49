"""Connected components of a graph held as an edge table, by alternating star contraction.

Every step is a grouped minimum and a join, so neither the edges nor the components
are ever gathered in one place.  The number of steps grows with the logarithm of
the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.storage import stored


def _stars(edges: DataFrame, node: str = "u", neighbour: str = "v") -> DataFrame:
    """Each edge with the smallest node among its ``u`` and that node's neighbours."""
    low = edges.groupBy(node).agg(F.min(neighbour).alias("low")).withColumn("low", F.least("low", node))
    return edges.join(low, node)


def component_ids(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(id, component_id) of every node with an edge to a smaller node of its component.

    ``edges`` has u and v; direction, repeated edges and loops don't matter.  The
    component's smallest node, and nodes without edges, are left out.  No edges, no rows.
    """
    edges = edges.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _stars(both).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        small = _stars(large)
        linked = small.filter("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(spark, linked.unionByName(small.select("u", F.col("low").alias("v"))).distinct(), "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
        before = now
