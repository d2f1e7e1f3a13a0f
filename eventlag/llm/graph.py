"""Connected components of link tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and loops
    don't matter. Returns ``node, component`` for each node that can reach a
    smaller one; all others are the smallest of their component and are left
    out. Links are rewired towards smaller neighbours until every component
    is a star around its smallest node, which takes a number of rounds that
    grows with the logarithm of the longest chain. A node with very many
    links is handled by partial minimums and splittable joins, never by one
    task.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        # Every neighbour larger than a node is linked to the smallest one around that node.
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Every smaller neighbour of a node, and the node, are linked to the smallest of them.
        lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (
            edges.join(lowest, "a")
            .where("b <> m")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionAll(lowest.select("a", F.col("m").alias("b")))
            .distinct()
        )
        edges = stored(edges, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
