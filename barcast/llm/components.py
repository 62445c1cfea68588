"""Connected components of a link table, for near-duplicate groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.runtime import cut_lineage


def _lowest(edges: DataFrame) -> DataFrame:
    """The lowest neighbour below each node."""
    return edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("low"))


def _lift(edges: DataFrame) -> DataFrame:
    """Tie every upper end to the lowest neighbour of its lower end (or to that end)."""
    low = _lowest(edges)
    return edges.join(low, edges["lo"] == low["node"], "left").select(
        "hi", F.coalesce("low", "lo").alias("lo")
    ).distinct()


def _gather(edges: DataFrame) -> DataFrame:
    """Tie each node and its lower neighbours to the lowest of them."""
    low = _lowest(edges)
    ends = F.explode(F.array("hi", "lo")).alias("hi")
    tied = edges.join(low, edges["hi"] == low["node"]).select(ends, F.col("low").alias("lo"))
    return tied.where(F.col("hi") != F.col("lo")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest id reachable over ``links``.

    ``links`` holds two bigint columns ``a`` and ``b``; order, repeats and self-links do
    not matter.  Every node but the smallest of its component has one row; nodes without
    links have none.  Alternating star contractions keep the table at most as long as
    the links and end after a number of rounds that grows with the logarithm of the
    longest path.  Each round is checkpointed, and only its row count and hash reach
    the driver.
    """
    edges = links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    edges = cut_lineage(edges.where(F.col("hi") != F.col("lo")).distinct())
    state = _state(edges)
    while state[0]:
        edges = cut_lineage(_gather(_lift(edges)))
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
