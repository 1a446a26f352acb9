"""Connected components of a large graph in a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.store import keep


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Links each node's neighbours to the smallest of them and the node itself.

    Either only the larger neighbours (from both directions of every edge), or
    the node and its smaller neighbours.
    """
    if larger:
        both = edges.union(edges.select("v", "u")).toDF("node", "near")
    else:
        both = edges.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("near"))
    smallest = both.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("least", "node"))
    linked = both.join(smallest, "node")
    if larger:
        out = linked.where("near > node").select(F.col("near").alias("u"), F.col("least").alias("v"))
    else:
        own = smallest.select(F.col("node").alias("u"), F.col("least").alias("v"))
        out = linked.select(F.col("near").alias("u"), F.col("least").alias("v")).union(own)
    return out.where("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node with an edge; the component is its smallest node.

    ``edges`` has long columns u and v.  Rounds alternate between linking larger
    and smaller neighbours to the smallest one until every node points at its
    component; a component of n nodes needs about log(n) rounds whatever its
    shape.  Every round is a written table.
    """
    spark = edges.sparkSession
    now = keep(spark, edges.where("u != v").select("u", "v").distinct(), "component_edges")
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        now = keep(spark, _to_smallest(_to_smallest(now, larger=True), larger=False), "component_edges")
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(now.select("v", "v").distinct())
