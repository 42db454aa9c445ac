"""Joins that give each row the result of its group, when a few groups may hold most rows, and names for their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups that are broadcast: no more than these, whatever the number of rows.
LARGEST = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, of: str, size: str, largest: int = LARGEST) -> DataFrame:
    """``rows`` inner joined to ``groups`` where column ``key`` equals the group's ``of``, which is unique.

    ``size`` tells how many rows a group has. The ``largest`` groups are
    broadcast, so that their rows stay where they are; only rows of the others,
    each with a small part of all rows, are shuffled by key. Null keys match
    nothing. Column names of both sides must differ.
    """
    top = groups.orderBy(F.desc(size), of).limit(largest)
    of_top = rows.join(F.broadcast(top), F.col(key) == F.col(of))
    keys = top.select(F.col(of).alias("top_"))
    others = rows.join(F.broadcast(keys), F.col(key) == F.col("top_"), "left_anti")
    return of_top.unionByName(others.join(groups, F.col(key) == F.col(of)))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it in any case."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name
