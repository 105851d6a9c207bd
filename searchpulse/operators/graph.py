"""Connected components, and the related-query graph built on them.

Keywords and their top related queries are nodes; each keyword-query pair
of a top list is an undirected edge. Components are found by alternating
*large-star* and *small-star* steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014): each step re-points edges at the smallest
neighbour, so every component shrinks to a star around its smallest node in
a number of rounds that grows with the logarithm of the graph, not with its
diameter. The edges are checkpointed to the shared folder each round, so the plan
never grows and a lost executor costs one round at most. Joins shuffle both sides, so that no round collects
nodes on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchpulse.functions import normalize_query
from searchpulse.session import ensure_checkpoint_dir


def related_edges(related: DataFrame) -> DataFrame:
    """Undirected keyword-query edges (both directions) of the top lists,
    texts lower-cased and trimmed; NULL or empty texts are not nodes."""
    pairs = related.filter(F.col("kind") == "top").select(
        normalize_query("keyword").alias("a"), normalize_query("query").alias("b")
    ).filter(
        F.col("a").isNotNull() & (F.col("a") != "") & F.col("b").isNotNull() & (F.col("b") != "")
    )
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def graph_nodes(related: DataFrame) -> DataFrame:
    """Every node: normalised map keys and top-list queries (even without edges)."""
    keys = related.select(normalize_query("keyword").alias("node"))
    queries = related.filter(F.col("kind") == "top").select(normalize_query("query").alias("node"))
    return keys.unionByName(queries).filter(
        F.col("node").isNotNull() & (F.col("node") != "")
    ).distinct()


def _mark(edges: DataFrame) -> tuple[int, int]:
    """Count and order-free digest of an edge set, to tell when a step changed nothing."""
    row = edges.agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("digest")
    ).first()
    return row["n"], row["digest"]


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of each node at the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return both.filter(F.col("b") > F.col("a")).join(least.hint("merge"), "a").select(
        F.col("b").alias("a"), F.least("a", "m").alias("b")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least.hint("merge"), "a").filter(F.col("b") != F.col("m")).select(
        F.col("b").alias("a"), F.col("m").alias("b")
    )
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def component_stars(edges: DataFrame) -> DataFrame:
    """Per node ``a`` that is not the smallest of its component: ``b``, the smallest.

    ``edges`` has columns ``a`` and ``b`` of one comparable type; direction,
    repeats, self-edges and NULL ends do not matter. Runs until nothing
    changes, with no cap on the number of rounds."""
    ensure_checkpoint_dir(edges.sparkSession)
    stars = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct().checkpoint(eager=True)
    mark = _mark(stars)
    while mark[0]:
        stars = _small_star(_large_star(stars)).checkpoint(eager=True)
        now = _mark(stars)
        if now == mark:
            break
        mark = now
    return stars


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per node: ``component`` = the smallest node text reachable from it, and
    ``size`` = the number of nodes in that component."""
    stars = component_stars(edges).select(F.col("a").alias("node"), F.col("b").alias("_least"))
    labels = nodes.select("node").join(stars, "node", "left").select(
        "node", F.coalesce("_least", "node").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")
