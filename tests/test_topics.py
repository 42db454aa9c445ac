"""Publishing to change topics and following them. The messages are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from ledgerlake.sources import topics
from ledgerlake.sources.tables import TableStore


def _messages(spark, values):
    return spark.createDataFrame([(t, f'{{"ID":{i % 7}}}', f'{{"N":{i}}}') for t in ("a", "b", "other") for i in values],
                                 "topic string, key_json string, value_json string")


def _follow(store, tmp_path, consumer, starting):
    stream = topics.subscribe(store, ["a", "b", "silent"], consumer, starting)
    stream.writeStream.format("parquet").option("path", f"{tmp_path}/{consumer}").option(
        "checkpointLocation", f"{tmp_path}/{consumer}-checkpoint").trigger(availableNow=True).start().awaitTermination()
    return sorted((r.topic, int(r.value[5:-1])) for r in store.spark.read.schema(topics.BUS_SCHEMA).parquet(f"{tmp_path}/{consumer}").collect())


def test_topics_are_followed_from_the_earliest_or_the_latest_message(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "bus"))
    for _ in range(2):  # the second time changes nothing
        topics.publish(store, _messages(spark, range(40)), 0)
    assert _follow(store, tmp_path, "new", topics.LATEST) == []
    topics.publish(store, _messages(spark, range(40, 60)), 1)
    assert _follow(store, tmp_path, "new", topics.LATEST) == [(t, i) for t in "ab" for i in range(40, 60)]
    assert _follow(store, tmp_path, "old", topics.EARLIEST) == [(t, i) for t in "ab" for i in range(60)]
    offsets, homes = {}, {}
    for r in store.read_all(topics.MESSAGES).collect():
        offsets.setdefault((r.topic, r.partition), []).append(r.offset)
        homes.setdefault((r.topic, bytes(r.key)), set()).add(r.partition)
    assert all(sorted(found) == list(range(len(found))) for found in offsets.values())
    assert all(len(home) == 1 for home in homes.values())


def test_a_failed_publish_is_never_delivered(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "bus"))
    good = _messages(spark, range(20))
    half = good.repartition(4).withColumn("value_json", F.when(F.col("value_json") == '{"N":7}', F.raise_error(F.lit("made-up failure"))).otherwise(F.col("value_json")))
    topics.publish(store, _messages(spark, range(20, 30)), 0)
    with pytest.raises(Exception, match="made-up failure"):
        topics.publish(store, half, 1)
    assert _follow(store, tmp_path, "reader", topics.EARLIEST) == [(t, i) for t in "ab" for i in range(20, 30)]
    # A write stopped before its commit has left files behind, but not where subscribers look.
    good.selectExpr("encode(key_json, 'UTF-8') key", "encode(value_json, 'UTF-8') value", "topic", "0 partition", "0L offset", "current_timestamp()::timestamp_ntz timestamp"
                    ).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{store.root}/{topics.MESSAGES}_unfinished/stopped")
    topics.publish(store, good, 1)
    assert _follow(store, tmp_path, "reader", topics.EARLIEST) == [(t, i) for t in "ab" for i in range(30)]


def test_publishing_leaves_messages_in_their_tasks(spark, tmp_path, monkeypatch):
    events = _messages(spark, range(40)).repartition(5)
    monkeypatch.setattr(type(events), "repartitionByRange", None)
    store = TableStore(spark, str(tmp_path / "bus"))
    topics.publish(store, events, 0)
    found = {}
    for r in store.read(topics.MESSAGES).collect():
        found.setdefault((r.topic, r.partition), []).append(r.offset)
    assert sum(map(len, found.values())) == 120 and all(sorted(o) == list(range(len(o))) for o in found.values())


def test_one_version_is_looked_up_alone(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for number in (0, 1, 10):
        store.write("t", spark.range(number + 1), version=number)
    assert set(store.versions("t")) == {0, 1, 10} and set(store.versions("t", 1)) == {1} and not store.versions("t", 2)


def test_tables_and_messages_are_written_compactly(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "bus"))
    topics.publish(store, _messages(spark, range(10)), 0)
    store.write("t", spark.range(3))
    written = [p.name for p in tmp_path.rglob("part-*")]
    assert written and all(name.endswith(".zstd.parquet") for name in written)
