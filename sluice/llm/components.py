"""Connected components of a graph held as a DataFrame of edges.

Alternating large-star and small-star steps: every round links each node
to the smallest neighbour it knows, until every component is one star
around its smallest node.  A round is two aggregates and two joins, so no
task ever holds a whole component and no edge reaches the driver; adaptive
execution splits the joins of very large neighbourhoods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.scratch import Scratch


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbourhood."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (
        both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them (edges have a > b)."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map every node of ``edges`` (first two columns) to its component's smallest node.

    Returns (node, component), one row per node that has an edge to another
    node.  Null ends, loops, repeated and reversed edges are harmless; an
    empty table gives an empty result.
    """
    a, b = edges.columns[:2]
    state, path = scratch.save(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
    )
    before = None
    while True:
        digest = state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if digest == before or digest[0] == 0:
            break
        before = digest
        following, next_path = scratch.save(_small_star(_large_star(state)))
        scratch.drop(path)
        state, path = following, next_path
    members = state.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
