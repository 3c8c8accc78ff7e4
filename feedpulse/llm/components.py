"""Connected components of a link table, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.sinks.storage import materialize


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours on one side of each node to its smallest neighbour."""
    both = edges if not larger else edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.least(F.min("low"), F.first("node")).alias("least"))
    linked = both.join(least, "node")
    if larger:
        out = linked.where(F.col("low") > F.col("node")).select(F.col("low").alias("node"), F.col("least").alias("low"))
    else:
        out = linked.select(F.col("low").alias("node"), F.col("least").alias("low")).unionByName(
            least.select("node", F.col("least").alias("low"))
        )
    return out.where(F.col("node") != F.col("low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Every round lets each node link its neighbours to the smallest of them,
    until nothing changes. The number of rounds grows with the logarithm of a
    component's size, and only counts reach the driver.
    """
    edges = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
    edges, before = materialize(edges.distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = materialize(_stars(_stars(edges, larger=True), larger=False))
    named = edges.select("node", F.col("low").alias("component"))
    return named.unionByName(named.select(F.col("component").alias("node"), "component").distinct())
