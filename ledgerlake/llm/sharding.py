"""Assign rows to shards by jump consistent hashing, and number the rows of each shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.saved import saved
from ledgerlake.sources.tables import read_table

#: A key jumps about ln(shards) times; for 2^31 shards more jumps than this have a chance below 1e-50.
MOST_JUMPS = 128


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards - 1`` of a key; only the key and the number of shards decide.

    Each jump draws a number from the key and the present shard, and leads to
    the next shard count at which the key would move. Hence one more shard
    takes its share of keys from all others, and no key moves between old ones.
    All rows with a null key share one shard.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(at: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at["next"]), 11) + 1) / F.lit(float(2**53))
        to = F.least(F.floor((at["next"] + 1) / draw), F.lit(shards)).cast("long")
        return F.when(at["next"] < shards, F.struct(at["next"].alias("shard"), to.alias("next"))).otherwise(at)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    jumps = F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS)))
    return F.aggregate(jumps, start, jump)["shard"].cast("int")


def with_slots(rows: DataFrame, group: str) -> DataFrame:
    """Add ``slot``, the gapless number from 0 of each row within its ``group``.

    A group may hold a third of all rows, so no task numbers a whole group:
    each input partition numbers its own part, and the parts' counts, summed
    over the earlier parts, give where each part starts. The rows are written
    first, since counts and numbers must be taken from the same partitions.
    """
    parts = saved(rows.withColumns({"part_": F.spark_partition_id(), "place_": F.monotonically_increasing_id()}), "slots")
    starts = (parts.groupBy(group, "part_").agg(F.count("*").alias("rows_"))
              .withColumn("start_", F.sum("rows_").over(Window.partitionBy(group).orderBy("part_")) - F.col("rows_"))
              .select(F.col(group).alias("group_"), F.col("part_").alias("of_part_"), "start_"))
    own = F.row_number().over(Window.partitionBy(group, "part_").orderBy("place_")) - 1
    return (parts.withColumn("own_", own)
            .join(starts, F.col(group).eqNullSafe(F.col("group_")) & (F.col("part_") == F.col("of_part_")))
            .withColumn("slot", F.col("own_") + F.col("start_"))
            .select(*rows.columns, "slot"))


def shard_rows(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` with ``shard``, ``grown_shard`` (the same with one more shard) and ``slot`` (number within the shard).

    Columns of these names are replaced. Repeated and null keys keep their
    rows; an empty table gives an empty one.
    """
    own = rows.drop("shard", "grown_shard", "slot")
    return with_slots(own.withColumns({"shard": jump_shard(own[key], shards), "grown_shard": jump_shard(own[key], shards + 1)}), "shard")


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Where each document goes in a set of 16 shards, with size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    digests = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return shard_rows(digests, "doc_id", shards).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
