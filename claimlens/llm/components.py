"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.plans.workspace import WorkTables


def connected_components(links: DataFrame, work: WorkTables) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``, long);
    component is the smallest node reachable.

    Alternates two steps until nothing changes: tie every larger neighbour of a node to
    the node's smallest neighbour, then tie the node and its smaller neighbours to it.
    The graph becomes stars around the smallest nodes after about log(nodes) repeats.
    Minimums combine before each shuffle, so a node with very many links stays cheap,
    and every repeat starts from a written table.  No links give no rows.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = work.keep(edges, "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        outer = edges.select(F.col("v").alias("u"), F.col("u").alias("v")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        outer = outer.union(least.select("u", F.col("m").alias("v"))).where("u > v").distinct()
        low = outer.groupBy("u").agg(F.min("v").alias("m"))
        inner = outer.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = work.keep(inner.union(low).where("u > v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(edges.select("v", "v").distinct())
