"""Change topics kept as files with a message bus's columns: publishing messages and subscribing to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import COMPRESSION, TableStore, new_run_folder

BUS_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp_ntz"
MESSAGES = "messages"
EARLIEST, LATEST = "earliest", "latest"


def next_offsets(store: TableStore) -> DataFrame:
    """The offset after the last message of each topic and partition."""
    messages = store.read_all(MESSAGES)
    if messages is None:
        messages = store.spark.createDataFrame([], BUS_SCHEMA)
    return messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next"))


def publish(store: TableStore, messages: DataFrame, batch: int, partitions: int = 3) -> None:
    """Append ``messages`` (topic, key_json, value_json) to their topics; a batch already published is left as it is.

    All messages of a key share a partition, and offsets rise by 1 in each.
    Messages of one key that must keep their order belong in different
    batches. Messages stay in the tasks they come from, and each task's share of
    a topic is numbered on its own, so nothing is shuffled; the table of shares
    that is broadcast has a few rows per task. A write that fails leaves nothing
    that a subscriber would see.
    """
    if batch in store.versions(MESSAGES):
        return
    rows = messages.select("topic", F.pmod(F.xxhash64("key_json"), F.lit(partitions)).cast("int").alias("partition"),
                           F.encode("key_json", "UTF-8").alias("key"), F.encode("value_json", "UTF-8").alias("value"))
    folder = new_run_folder(store.spark, "published")
    rows.sortWithinPartitions("topic", "partition").withColumn("id", F.monotonically_increasing_id()).withColumn(
        "task", F.spark_partition_id()).write.option("compression", COMPRESSION).parquet(folder)
    rows = store.spark.read.parquet(folder)
    earlier = Window.partitionBy("topic", "partition").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("topic", "partition", "task").agg(F.min("id").alias("first"), F.count("*").alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(next_offsets(store), ["topic", "partition"], "left")
    offset = F.coalesce("next", F.lit(0)) + F.col("before") + F.col("id") - F.col("first")
    store.write(MESSAGES, rows.join(F.broadcast(ranges), ["topic", "partition", "task"]).select(
        "key", "value", "topic", "partition", offset.alias("offset"), F.current_timestamp().cast("timestamp_ntz").alias("timestamp")),
                version=batch, at_once=True)


def subscribe(store: TableStore, topics: list[str], consumer: str, starting: str = EARLIEST, max_files: int = 1000) -> DataFrame:
    """The messages of ``topics`` as a stream, from the first one or from those published after the first subscription.

    Where a ``consumer`` began is kept in the store, so that it misses nothing
    between a stop and a restart. Topics that are silent or absent give no rows.
    """
    stream = (store.spark.readStream.schema(BUS_SCHEMA).option("maxFilesPerTrigger", max_files)
              .parquet(f"{store.path(MESSAGES)}/*").where(F.col("topic").isin(topics)))
    if starting == EARLIEST:
        return stream
    begun = f"{consumer}_begun"
    if not store.exists(begun):
        store.write(begun, next_offsets(store), version=0)
    return stream.join(F.broadcast(store.read(begun)), ["topic", "partition"], "left").where(
        F.col("offset") >= F.coalesce("next", F.lit(0))).select(*(c.split()[0] for c in BUS_SCHEMA.split(", ")))
