"""Connected components of a large, sparse graph of 64-bit nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quarry.session import write_named


def _contents(pairs: DataFrame) -> tuple:
    """The number of links and a sum of their hashes: equal for equal sets of links."""
    return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component): the smallest node reachable over ``edges`` (a, b).

    Each round points every neighbour, and the node itself, at the smallest
    node of its neighbourhood: first neighbours that are larger, then those
    that are smaller.  The graph shrinks towards one star per component, so
    the number of rounds grows with the logarithm of the longest path.  Only
    minima are grouped, never neighbour lists, so a node with very many
    neighbours needs no large group.  Every round is written to the shared
    folder, which keeps plans short and survives lost executors.

    Nodes without an edge do not appear.  No edges: an empty result.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = write_named(pairs, "component-edges")
    state = _contents(pairs)
    while state[0]:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        pairs = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = pairs.groupBy("a").agg(F.min("b").alias("low"))
        moved = pairs.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = write_named(moved.union(lowest).distinct(), "component-edges")
        # Stars stay as they are; any other graph changes.
        before, state = state, _contents(pairs)
        if state == before:
            break
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
