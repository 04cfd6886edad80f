"""Connected components of an undirected graph, as alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has an edge.

    ``edges`` holds one edge in its first two columns, of any one ordered type.
    Null ends, self-loops and repeated edges are ignored.  Returns
    ``(node, component)``; a node without an edge to another node is absent,
    so an empty graph gives an empty table.

    Each pass links the larger neighbours of a node to its smallest neighbour,
    then the node and its smaller neighbours to the smallest of them.  Both
    keep the components and the number of edges bounded, halve long chains and
    end in one star per component.  No node's neighbours are gathered: minima
    are combined before the shuffle and the joins split over hot nodes.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    links = checkpointed(edges.where(a != b)
                         .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    state = _signature(links)
    while state[0]:
        links = checkpointed(_small_star(_large_star(links)))
        state, before = _signature(links), state
        if state == before:
            break
    stars = links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return stars.unionByName(links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())


def _signature(links: DataFrame) -> tuple:
    """Count and order-free hash of the edges: equal when a pass changed nothing."""
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
    return tuple(row)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(links.select("lo", "hi"))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.join(low, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    low = links.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = links.join(low, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.where(F.col("hi") != F.col("lo")).union(low).distinct()
