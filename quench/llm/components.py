"""Connected components of a graph given as an edge table, by alternating star contractions.

Each pass links the neighbours of a node to the smallest of them, first those above the node,
then those below it, until every node hangs on the smallest node of its component. Only edges
move between executors; the driver sees one count and one checksum a pass. Every join is a merge
join, as a table that is broadcast is first built in the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quench.session import store


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.filter("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least.hint("merge"), "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``edges``, a table of two long columns.

    ``component`` is the smallest node that can be reached. Repeated edges, loops and either
    direction are fine; edges with a NULL end are ignored. An empty table gives an empty one.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a.isNotNull() & b.isNotNull())
    # All that follows reads the stored edges, so that those given are worked out once.
    edges = store(edges.distinct(), "edges")
    loops = edges.filter("u = v")
    seen, links = None, edges.filter("u > v")
    while True:
        mark = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        links = store(_small_star(_large_star(links)), "edges")
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component"))
    linked = links.select("u").union(links.select("v")).distinct()
    alone = loops.join(linked.hint("merge"), "u", "left_anti")
    found = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return found.union(roots.distinct()).union(alone.distinct())
