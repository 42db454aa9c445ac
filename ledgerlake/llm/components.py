"""Connected components of a graph that no single task can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.groups import join_groups
from ledgerlake.llm.saved import saved


def _mirrored(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the least node among it and them.

    ``edges`` holds (node ``a``, neighbour ``b``). The least neighbour is an
    aggregate joined back, and the nodes with most links are broadcast, so a
    node with a third of all links needs no task of its own.
    """
    least = (edges.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m"), F.count("*").alias("links"))
             .select("of", F.least("of", "m").alias("m"), "links"))
    joined = join_groups(edges, least, "a", "of", "links")
    pairs = joined.where(F.col("b") > F.col("a")).select("b", "m") if larger_only else joined.select("b", "m").unionByName(least.select(F.col("of").alias("b"), "m"))
    return pairs.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is linked to over any number of ``links`` (columns a and b).

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones and itself, to the least of them. Each
    step is written, and the number of rounds grows with the logarithm of the
    longest chain. Roots and nodes without links have no row.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        up = saved(_to_least(_mirrored(edges), larger_only=True), "links")
        edges = saved(_to_least(up, larger_only=False), "links")
