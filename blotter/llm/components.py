"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.storage import written


def _neighbour_minimum(edges: DataFrame) -> DataFrame:
    """Every (node, other) with the smallest of the node and its neighbours."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    return edges.join(least.select("node", F.least("node", "least").alias("least")), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node of ``links`` (a, b) can reach.

    Alternates two steps until nothing changes: every node hands its larger neighbours
    to its smallest one, then its smaller neighbours and itself.  Chains halve in each
    turn, and no node's neighbours are ever gathered in one place.  A link from a node to
    itself makes it a component of its own.
    """
    a, b = F.col("a"), F.col("b")
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    edges = written(edges, "edges")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select("node", F.col("other").alias("component")).union(
                edges.select("other", "other").distinct()
            ).groupBy("node").agg(F.min("component").alias("component"))
        state = now
        both = edges.union(edges.select("other", "node"))
        large = (
            _neighbour_minimum(both)
            .filter(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .distinct()
        )
        # Nodes without a larger neighbour are the other ends of these edges.
        small = _neighbour_minimum(large)
        edges = written(
            small.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .filter(F.col("node") != F.col("other"))
            .union(small.select("node", F.col("least").alias("other")))
            .distinct(),
            "edges",
        )
