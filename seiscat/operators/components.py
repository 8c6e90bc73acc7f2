"""Connected components of an edge list, by large-star and small-star rounds.

The rounds rewrite edges as Kiveris et al. describe ("Connected Components in
MapReduce and Beyond", 2014): every node's neighbours are hung onto its
smallest neighbour until all components are stars. The number of rounds grows
with the logarithm of the component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seiscat.session import shared_root


def _hubs(edges: DataFrame, node: str, hub) -> DataFrame:
    """Each node's hub. Checkpointed, so that the join with the edges shuffles
    both sides anew and Spark can split the partition of a node with many edges."""
    return edges.groupBy(node).agg(hub.alias("hub")).checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    hubs = _hubs(both, "src", F.least(F.min("dst"), F.col("src")))
    moved = both.filter("dst > src").join(hubs, "src")
    return moved.select(F.col("hub").alias("src"), "dst").filter("src <> dst").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    hubs = _hubs(edges, "dst", F.min("src"))
    joined = edges.join(hubs, "dst")
    spokes = joined.filter("src <> hub").select(F.col("hub").alias("src"), F.col("src").alias("dst"))
    return spokes.unionByName(hubs.select(F.col("hub").alias("src"), "dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(comp_node, root)`` for every node on an edge; ``root`` is the smallest
    node of its component. ``edges`` holds pairs ``src < dst``, repeats allowed."""
    shared_root(edges.sparkSession)
    stars = edges.select("src", "dst").distinct().checkpoint()
    while not stars.isEmpty():
        stars = _small_star(_large_star(stars).checkpoint()).checkpoint()
        # All stars: no node has two centres, and no centre hangs off another.
        parents = stars.groupBy("dst").agg(F.count("src").alias("n"))
        chained = stars.select(F.col("src").alias("dst")).distinct().join(parents, "dst", "left_semi")
        if parents.filter("n > 1").select("dst").unionAll(chained).isEmpty():
            break
    leaves = stars.select(F.col("dst").alias("comp_node"), F.col("src").alias("root"))
    return leaves.unionByName(stars.select(F.col("src").alias("comp_node"), F.col("src").alias("root")).distinct())
