"""Connected components of an edge list, computed with DataFrames.

Alternates two steps that only re-link nodes and never join two neighbours
lists: the large-star step links every larger neighbour of a node to the
smallest one, the small-star step does so for the smaller neighbours.  Long
chains fold up in a number of rounds that grows with the logarithm of their
length, and at the end every node links to the smallest id of its component.
Each round's links are checkpointed to the session's checkpoint folder, which
cuts the lineage and lets a lost executor resume from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.session import reliable_checkpoint


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    nearest = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("low"))
    return both.where("dst > src").join(nearest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))


def _small_star(links: DataFrame) -> DataFrame:
    nearest = links.groupBy("src").agg(F.min("dst").alias("low"))
    moved = links.join(nearest, "src").where("dst > low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.unionByName(nearest.withColumnRenamed("low", "dst")).distinct()


def component_links(edges: DataFrame) -> DataFrame:
    """``edges[src, dst]`` (undirected) -> ``[id, component]`` for every node with an edge to
    another node, the component being the smallest id in it."""
    links = edges.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    links = reliable_checkpoint(links.distinct())
    seen = None
    while True:
        # Equal counts and hashes of the links: the last round changed nothing.
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")), F.sum(F.hash("src", "dst").cast("long"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("src").alias("id"), F.col("dst").alias("component")).unionByName(
                links.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct())
        seen = state
        links = reliable_checkpoint(_small_star(_large_star(links)))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes[id]`` and ``edges[src, dst]`` (undirected) -> ``[id, component]``, each node once;
    a node without an edge is its own component."""
    found = component_links(edges)
    return nodes.select("id").distinct().join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
