"""Connected components of a link table, by rounds of Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qalens.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node the smallest node that it can reach.

    ``links`` has the columns ``a`` and ``b`` in any direction, with repeats
    and self-links allowed. Returns ``node`` and ``root`` for every node but
    the roots themselves; no links give no rows.

    Rounds of large and small stars: each node hands its neighbours to the
    smallest of them, first the larger ones, then the others, until the
    links form stars. The number of rounds grows with the logarithm of the
    longest chain. Minima are combined before they are shuffled, and both
    sides of each join are stored tables, so that Spark can split the rows
    of a node with very many neighbours.
    """
    tidy = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = staged(links.where("a != b").select(*tidy).distinct(), "links")
    before = None
    while (now := _state(edges)) != before and now[0]:
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _star(both, both.where("b > a"), include_self=False)
        edges = _star(edges, edges, include_self=True)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _star(neighbours: DataFrame, moved: DataFrame, include_self: bool) -> DataFrame:
    """Link ``moved.b`` to the smallest of ``a`` and its neighbours."""
    least = staged(neighbours.groupBy("a").agg(F.min("b").alias("low"))
                   .select("a", F.least("a", "low").alias("low")), "least")
    edges = moved.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if include_self:
        edges = edges.union(least.select("a", F.col("low").alias("b")))
    return staged(edges.where("a != b").distinct(), "links")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
