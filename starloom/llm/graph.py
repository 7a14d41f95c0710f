"""Connected components of large graphs held as edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
    return row[0], row[1] or 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; a component is its smallest node.

    Alternates two steps until the edges stop changing. First every node hands
    its larger neighbours to its smallest neighbour, then its smaller ones.
    Each step keeps components whole and shortens paths, and the number of
    rounds grows with the logarithm of the longest path. Steps are aggregates
    and joins of plain edge rows, so a node with very many neighbours never
    needs to fit one task: partial minima are combined before the shuffle and
    adaptive execution splits its join. Every round is checkpointed.

    Ids are longs and not NULL. Self-loops give a component of one node.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    nodes = pairs
    before = _state(pairs)
    while True:
        both = pairs.union(pairs.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = smaller.union(smallest).where("a <> b").distinct().checkpoint()
        after = _state(pairs)
        if after == before:
            break
        before = after
    roots = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return roots.join(pairs.select(F.col("a").alias("node"), "b"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component"))
