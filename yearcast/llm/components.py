"""Connected components of a graph given by its edges, in a few joins whatever the groups' size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearcast.llm.storage import saved


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` of every node of the edges ``(a, b)``; a component is named by its smallest id.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then every node hands its smaller neighbours to its smallest one.  Groups shrink to stars in a logarithmic number of
    rounds, and no step gathers a node's neighbours in one row or task.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "graph")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u")
        small = small.select(F.col("v").alias("u"), F.col("low").alias("v")).where("u <> v").unionByName(low.select("u", F.col("low").alias("v"))).distinct()
        edges = saved(small, "graph")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
