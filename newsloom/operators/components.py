"""Connected components of a graph given as a table of edges.

The alternating large-star / small-star method (Kiveris et al., "Connected
Components in Map Reduce and Beyond", SoCC 2014) needs O(log^2 n) rounds, each
a few grouped minima and joins over the previous round's edges. Every round
reads the last one several times, so each is cut with a reliable checkpoint in
the session's checkpoint folder; a lost executor then re-reads one round
instead of replaying all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.session import checkpoint_root

MAX_ROUNDS = 200


def _both_ways(edges: DataFrame) -> DataFrame:
    # Every edge points from the larger node to the smaller one, so an edge and
    # its reverse never both occur and the union needs no distinct.
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _with_minimum(edges: DataFrame, minimum: Column) -> DataFrame:
    """Each edge with ``m``, the minimum over all edges of its ``src``.

    A component's smallest node gathers an edge from every member. Its key is
    therefore wrapped in an expression before the join: Spark then exchanges
    both sides for the join itself, and adaptive execution may split the
    partition that holds the hot node.
    """
    least = edges.groupBy("src").agg(minimum.alias("m"))
    keyed = least.select(F.when(F.col("m").isNotNull(), F.col("src")).alias("_node"), "m")
    return edges.join(keyed, edges["src"] == keyed["_node"]).drop("_node")


def _large_star(edges: DataFrame) -> DataFrame:
    # For every node u, link each larger neighbour to the smallest of u's neighbourhood.
    return (
        _with_minimum(_both_ways(edges), F.least(F.min("dst"), F.min("src")))
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # For every node u, link u and each smaller neighbour to the smallest of them.
    linked = _with_minimum(edges, F.min("dst"))
    ends = F.explode(F.array("src", "dst"))
    return (
        linked.select(ends.alias("v"), "m")
        .where(F.col("v") != F.col("m"))
        .select(F.col("v").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _signature(edges: DataFrame) -> tuple:
    # A set of distinct edges, summed up: equal sets have equal signatures.
    digest = F.xxhash64("src", "dst")
    return tuple(edges.agg(
        F.count(F.lit(1)), F.bit_xor(digest), F.sum(F.shiftright(digest, 40)),
    ).first())


def components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node, root) for every node on an edge; root is the smallest node of its component.

    ``edges`` has the columns ``src`` and ``dst``; direction, repeats and loops
    don't matter, and rows with a null end are ignored.
    """
    checkpoint_root(edges.sparkSession)
    current = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    seen = _signature(current)
    for _ in range(max_rounds):
        if seen[0] == 0:
            break
        current = _small_star(_large_star(current)).checkpoint()
        before, seen = seen, _signature(current)
        if seen == before:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # Now every component is a star: each member points to its smallest node.
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("root")).distinct()
    return current.select(F.col("src").alias("node"), F.col("dst").alias("root")).unionByName(roots)
