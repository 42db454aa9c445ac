"""Type-1 merge of a source into a target table on one key."""

from __future__ import annotations

from pyspark.sql import DataFrame


def upsert(target: DataFrame | None, source: DataFrame, key: str) -> DataFrame:
    """Every source row, plus each target row whose key the source lacks.

    A matched source row replaces the whole target row, nulls included; a
    new key is inserted; nothing is deleted. ``source`` must be unique per
    key. The anti join shuffles both sides on the key (or broadcasts the
    source keys when adaptive execution measures them small), so the cost is
    one pass over each side whatever the share of updates.
    """
    if target is None:
        return source
    kept = target.join(source.select(key), on=key, how="left_anti")
    return kept.unionByName(source.select(*target.columns))


def insert_new(target: DataFrame | None, source: DataFrame, key: str) -> DataFrame:
    """Target rows unchanged, plus source rows whose key the target lacks."""
    if target is None:
        return source
    fresh = source.join(target.select(key), on=key, how="left_anti")
    return target.unionByName(fresh.select(*target.columns))
