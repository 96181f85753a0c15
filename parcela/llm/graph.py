"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcela.session import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` of every node in ``links``; the component is the smallest node it reaches.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its smallest one, then
    every node hands its smaller neighbours to the smallest of them.  The links become stars around each
    component's smallest node after a number of rounds that grows with the logarithm of the component.  Minima
    are pre-aggregated and then joined, so a node with very many links is never gathered in one task.  Links with
    a null end are ignored, and so are those of a node to itself, save that the node is returned.
    """
    ends = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    nodes = ends.where("u = v").select("u")
    stars = cut_lineage(ends.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                        .distinct())
    before = None
    while True:
        both = stars.unionAll(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = cut_lineage(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
        large = cut_lineage(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .unionAll(least.where("m < u").select("u", F.col("m").alias("v"))).distinct())
        least = cut_lineage(large.groupBy("u").agg(F.min("v").alias("m")))
        stars = cut_lineage(large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .unionAll(least.select("u", F.col("m").alias("v"))).distinct())
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = stars.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    linked = stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(roots)
    alone = nodes.distinct().join(linked, nodes.u == linked.node, "left_anti")
    return linked.unionAll(alone.select("u", "u"))
