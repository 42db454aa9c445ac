"""Groups of nodes that are joined by links, directly or through others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import TableStore, new_run_folder


def star_links(rows: DataFrame, node: str, value: list[str]) -> DataFrame:
    """Link each ``node`` to the least node with the same ``value`` columns; nodes that share none have no row.

    A value of n nodes gives n - 1 links, and the least node is found with
    map-side combining, so a value of very many nodes stays cheap. Rows with a
    null among the values are left out.
    """
    known = rows.select(node, *value).dropna()
    least = known.groupBy(*value).agg(F.min(node).alias("b"), F.max(node).alias("last")).where("b < last").drop("last")
    return known.join(least, value).select(F.col(node).alias("a"), "b").where("a != b")


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every node in ``links`` (columns a and b); joined nodes have the same root.

    In each round every node moves into the one with the lowest random number
    among itself and its neighbours, and the links between the remaining nodes
    go on. At least a fourth of the nodes goes in a round on average, whatever
    the shape of the graph, so a long chain takes a number of rounds that grows
    with the logarithm of its length. Rounds are written, and then followed
    back. Which node becomes the root has no meaning.
    """
    store = TableStore(links.sparkSession, new_run_folder(links.sparkSession, "connected"))

    def saved(name: str, df: DataFrame) -> DataFrame:
        store.write(name, df)
        return store.read(name)

    tidy = lambda df: df.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links, moves = saved("links", tidy(links)), []
    while not links.isEmpty():
        drawn = lambda c: F.struct(F.xxhash64(F.lit(len(moves)), c).alias("number"), F.col(c).alias("node"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        into = both.groupBy("a").agg(F.min(drawn("b")).alias("near")).select(F.col("a").alias("node"), F.least("near", drawn("a"))["node"].alias("root"))
        into = saved("moves", into)
        moves.append(into)
        end = lambda c: into.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root"))
        links = saved("links", tidy(links.join(end("a"), "a").join(end("b"), "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))))
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = moves.pop()
    while moves:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = saved("roots", moves.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root")))
    return roots
