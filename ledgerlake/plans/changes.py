"""Change feed jobs: publish staged tables as change messages, decode and monitor them.

Publishing re-aims log-based capture as a comparison of two table versions:
a key only in the new version is a create, only in the old one a delete, in
both with any column different an update. Decoding treats messages as they
arrive from a message bus (key and value bytes, topic, partition, offset).
All jobs are batch DataFrame plans; ``ledgerlake.streaming`` runs the same
transforms on streams.
"""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import cdc as C
from ..sources import topics
from ..sources.tables import TableStore, new_run_folder, read_table
from .entities import ALERT_COLUMNS, ENTITIES, EntitySpec
from .stage import clean, outcomes_of, published_rows
from .staging_jobs import new_staging, stage_tables

MID_YEAR = "2025-07-01 00:00:00"
RECORD, TOMBSTONE, INVALID = "record", "tombstone", "invalid"


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def expected_topics(spark: SparkSession) -> DataFrame:
    """The ten change topics that should exist (a fixed list, one row each)."""
    return spark.createDataFrame([(C.topic_of(t), t) for t in C.CAPTURED_TABLES], "topic string, tbl string")


# ---------------------------------------------------------------- decoding


def key_object(key: Column | str) -> Column:
    """The key as a parsed JSON object if its bytes are valid UTF-8 holding exactly one object."""
    key = F.col(key) if isinstance(key, str) else key
    return F.when(C.is_valid_utf8_bytes(key), C.parse_object(key.cast("string")))


def _allow_repeated_fields(messages: DataFrame) -> None:
    """Let the session read JSON objects that repeat a field; the last value wins."""
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def decode(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode keys and values and classify each message (one row per message)."""
    _allow_repeated_fields(messages)
    value_text = F.col("value").cast("string")
    with_obj = messages.select(
        "topic", "partition", "offset", *keep,
        C.utf8_text("key").alias("key_text"),
        F.col("value").isNull().alias("_tombstone"),
        C.is_valid_utf8_bytes("value").alias("_utf8"),
        F.when(C.is_valid_utf8_bytes("value"), C.parse_object(value_text)).alias("_obj"),
        C.utf8_text("value").alias("_text"),
    )
    kind = (F.when(F.col("_tombstone"), F.lit(TOMBSTONE))
            .when(F.col("_obj").isNotNull(), F.lit(RECORD))
            .otherwise(F.lit(INVALID)))
    obj = F.col("_obj")
    return with_obj.select(
        "topic", "partition", "offset", *keep, "key_text",
        kind.alias("kind"),
        F.when(obj.isNotNull(), F.col("_text")).alias("value_json"),
        F.when(~F.col("_tombstone") & obj.isNull(), F.col("_text")).alias("fallback_text"),
        C.field(obj, "__table").alias("tbl"),
        C.field(obj, "__op").alias("op"),
        C.field(obj, "__source_ts_ms", "bigint").alias("source_ts_ms"),
        (C.field(obj, "__deleted") == F.lit("true")).alias("deleted"),
    )


def cdc_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change message decoded and classified as record, tombstone or invalid."""
    return decode(read_table(spark, tables_dir, "cdc_messages"))


TRANSACTION_TEXT_FIELDS = ("TXN_ID", "SRC_ACCOUNT_ID", "DST_ACCOUNT_ID", "MERCHANT_ID", "CURRENCY", "CHANNEL", "STATUS")


def decode_transactions(messages: DataFrame) -> DataFrame:
    """Typed transaction rows from the transaction topic's record messages."""
    _allow_repeated_fields(messages)
    topic = C.topic_of("TRANSACTIONS")
    msgs = messages.where(F.col("topic") == topic).select(
        "partition", "offset",
        F.when(C.is_valid_utf8_bytes("value"), C.parse_object(F.col("value").cast("string"))).alias("obj"))
    obj = F.col("obj")
    text = {f: C.field(obj, f).alias(f.lower()) for f in TRANSACTION_TEXT_FIELDS}
    return msgs.where(obj.isNotNull()).select(
        "partition", "offset",
        text["TXN_ID"], text["SRC_ACCOUNT_ID"], text["DST_ACCOUNT_ID"], text["MERCHANT_ID"],
        C.base64_decimal(C.field(obj, "AMOUNT"), 2).try_cast("decimal(10,2)").alias("amount"),
        text["CURRENCY"], text["CHANNEL"],
        C.epoch_millis_to_timestamp(C.field(obj, "TS", "bigint")).alias("ts"),
        text["STATUS"],
        C.field(obj, "__op").alias("op"),
        (C.field(obj, "__deleted") == F.lit("true")).alias("deleted"),
    )


def cdc_decode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction change records as typed rows (base64 decimals, epoch-millisecond times)."""
    return decode_transactions(read_table(spark, tables_dir, "cdc_messages"))


def bad_messages(messages: DataFrame, expected: DataFrame) -> DataFrame:
    """Messages a consumer cannot apply, with the first reason that applies."""
    decoded = decode(messages, keep=("key",)).join(
        F.broadcast(expected.select("topic", F.lit(True).alias("_expected"))), "topic", "left")
    reason = (F.when(F.col("kind") == INVALID, F.lit("invalid_value"))
              .when(F.col("key").isNull(), F.lit("null_key"))
              .when(key_object("key").isNull(), F.lit("invalid_key"))
              .when(F.col("_expected").isNull(), F.lit("uncaptured_topic")))
    return decoded.select("topic", "partition", "offset", reason.alias("reason")).where(F.col("reason").isNotNull())


def cdc_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of change messages with invalid values or keys, or on uncaptured topics."""
    bad = bad_messages(read_table(spark, tables_dir, "cdc_messages"), expected_topics(spark))
    store = TableStore(spark, new_run_folder(spark, "cdc-quarantine"))
    store.write("bad_messages", bad)
    return store.read("bad_messages")


def cdc_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-tombstone messages delivered more than once at different offsets."""
    msgs = read_table(spark, tables_dir, "cdc_messages").where(F.col("value").isNotNull())
    return msgs.groupBy("topic", "partition", "key", "value").agg(
        F.min("offset").alias("first_offset"),
        F.count_distinct("offset").alias("copies"),
    ).where(F.col("copies") >= 2).select("topic", "partition", "first_offset", "copies")


def topic_coverage(expected: DataFrame, topics: DataFrame) -> DataFrame:
    return expected.join(topics.select("topic"), "topic", "left_anti").select("topic")


def cdc_topic_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected change topics that the message bus does not have."""
    return topic_coverage(expected_topics(spark), read_table(spark, tables_dir, "broker_topics"))


def feed_health(messages: DataFrame, topics: DataFrame, expected: DataFrame) -> DataFrame:
    """Per expected topic: listed, message count, has data and the first message as a sample.

    Messages are reduced to one row per topic (count and the first message,
    combined map-side) before they meet the ten expected topics.
    """
    position = F.struct("partition", "offset")
    per_topic = messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min_by(F.struct("partition", "offset", "key", "value"), position).alias("s"),
    )
    sample = decode(per_topic.select("topic", "s.partition", "s.offset", "s.key", "s.value"))
    sample = sample.select(
        "topic",
        F.col("partition").alias("sample_partition"),
        F.col("offset").alias("sample_offset"),
        F.col("key_text").alias("sample_key"),
        F.coalesce("value_json", "fallback_text").alias("sample_value"))
    listed = topics.select("topic", F.lit(True).alias("listed")).distinct()
    counts = per_topic.select("topic", "messages")
    out = expected.select("topic").join(listed, "topic", "left").join(counts, "topic", "left").join(sample, "topic", "left")
    listed_col = F.coalesce(F.col("listed"), F.lit(False))
    messages_col = F.coalesce(F.col("messages"), F.lit(0)).cast("bigint")
    return out.select(
        "topic", listed_col.alias("listed"), messages_col.alias("messages"),
        (listed_col & (messages_col > 0)).alias("has_data"),
        "sample_partition", "sample_offset", "sample_key", "sample_value")


def cdc_feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each expected topic exists, how many messages it holds, and one sample message."""
    return feed_health(read_table(spark, tables_dir, "cdc_messages"),
                       read_table(spark, tables_dir, "broker_topics"), expected_topics(spark))


def feed_verdict(health: DataFrame) -> DataFrame:
    passed = F.coalesce(F.bool_or("has_data"), F.lit(False))
    return health.agg(
        passed.alias("passed"),
        F.when(passed, F.lit(0)).otherwise(F.lit(2)).alias("exit_code"),
        F.count_if(~F.col("listed")).cast("int").alias("missing_topics"),
        F.count_if(F.col("listed") & (F.col("messages") == 0)).cast("int").alias("silent_topics"),
    )


def cdc_feed_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass (exit code 0) when any expected, existing topic has data; otherwise fail (2)."""
    return feed_verdict(cdc_feed_health(spark, tables_dir))


def current_state(changes: DataFrame) -> DataFrame:
    """Last change per table and key (by partition, then offset); deleted keys removed.

    The reduction is an aggregation, so it combines map-side and a key with
    many changes never gathers them in one task.
    """
    last = changes.groupBy(F.col("tbl").alias("_tbl_name"), "key_norm").agg(
        F.max_by(F.struct("key_text", "op", "source_ts_ms", "value_json", "deleted"),
                 F.struct("partition", "offset")).alias("w"),
    )
    alive = ~(F.coalesce(F.col("w.deleted"), F.lit(False)) | (F.coalesce(F.col("w.op"), F.lit("")) == "d"))
    return last.where(alive).select(
        F.col("_tbl_name").alias("tbl"), F.col("w.key_text").alias("key_json"), F.col("w.op").alias("op"),
        F.col("w.source_ts_ms").alias("source_ts_ms"), F.col("w.value_json").alias("value_json"))


def applicable_changes(messages: DataFrame, expected: DataFrame) -> DataFrame:
    """Record messages on expected topics whose key is a JSON object, with the key in canonical form.

    ``expected`` (topic, tbl) is the fixed list of ten topics, so broadcasting it is bounded.
    """
    decoded = decode(messages, keep=("key",)).where(F.col("kind") == RECORD).drop("tbl")
    decoded = decoded.join(F.broadcast(expected), "topic")
    return decoded.withColumn("key_norm", C.canonical_json(key_object("key"))).where(F.col("key_norm").isNotNull())


def cdc_apply_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current row of every key of every captured table after applying all change messages."""
    changes = applicable_changes(read_table(spark, tables_dir, "cdc_messages"), expected_topics(spark))
    state = current_state(changes)
    store = TableStore(spark, new_run_folder(spark, "cdc-current-state"))
    store.write("current_state", state, partition_by=("tbl",))
    return store.read("current_state").select("tbl", "key_json", "op", "source_ts_ms", "value_json")


# ---------------------------------------------------------------- audit log

#: Messages of a key that one task orders at most, by offset.
OFFSETS_PER_STEP = 100_000


def with_row_before(changes: DataFrame) -> DataFrame:
    """Add ``after``, the row's JSON that each message leaves (null after a delete), and ``before``, that of the key's last message.

    Messages are ordered by partition and offset within steps of
    ``OFFSETS_PER_STEP`` offsets. The first of a step looks back to the last of
    the key's step before it, taken from one row a step, so a key with very
    many messages is spread over many tasks.
    """
    gone = F.coalesce("deleted", F.lit(False)) | (F.coalesce("op", F.lit("")) == "d")
    step = ["tbl", "key_norm", "partition", "step"]
    rows = changes.withColumns({"after": F.when(~gone, F.col("value_json")), "step": F.floor(F.col("offset") / OFFSETS_PER_STEP)})
    steps = rows.groupBy(*step).agg(F.max_by(F.struct("after"), "offset").alias("last")).withColumn(
        "step_before", F.lag("last").over(Window.partitionBy("tbl", "key_norm").orderBy("partition", "step"))).drop("last")
    within = F.lag(F.struct("after")).over(Window.partitionBy(*step).orderBy("offset"))
    return rows.withColumn("within", within).join(steps, step).withColumn("before", F.coalesce("within", "step_before")["after"]).drop(
        "within", "step_before", "step")


def field_changes(changes: DataFrame) -> DataFrame:
    """One row for each message and field whose value differs from the row before it (see ``with_row_before``).

    Values are compared as parsed JSON; a missing row or field counts as null.
    Strings are told as they are, other values as JSON text.
    """
    _allow_repeated_fields(changes)

    def fields(text: str) -> Column:
        parsed = F.try_variant_get(C.parse_object(text), "$", "map<string,variant>")
        return F.coalesce(F.map_filter(parsed, lambda name, value: ~name.startswith("__")), F.create_map().cast("map<string,variant>"))

    sides = with_row_before(changes).select("tbl", "partition", "offset", F.col("key_text").alias("key_json"), "op",
                                            fields("before").alias("before"), fields("after").alias("after"))
    value = lambda side: F.col(side)[F.col("column")]
    as_json = lambda side: F.nullif(F.to_json(value(side)), F.lit("null"))
    return (sides.withColumn("column", F.explode(F.array_union(F.map_keys("before"), F.map_keys("after"))))
            .where(~as_json("before").eqNullSafe(as_json("after")))
            .select("tbl", "partition", "offset", "column", "key_json", "op",
                    F.try_variant_get(value("before"), "$", "string").alias("old_value"), F.try_variant_get(value("after"), "$", "string").alias("new_value")))


def change_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a field in the captured tables, with its old and new value, kept as a table."""
    changes = applicable_changes(read_table(spark, tables_dir, "cdc_messages"), expected_topics(spark))
    store = TableStore(spark, new_run_folder(spark, "audit-log"))
    store.write("audit_log", field_changes(changes), partition_by=("tbl",))
    return store.read("audit_log").select("tbl", "partition", "offset", "column", "key_json", "op", "old_value", "new_value")


# ---------------------------------------------------------------- publishing


def _row_columns(spec: EntitySpec) -> list[tuple[str, Column]]:
    return [(name, F.col(name)) for name in spec.columns]


def _source_ts_ms() -> Column:
    return F.unix_millis(F.current_timestamp())


def snapshot_events(table: DataFrame, spec: EntitySpec) -> DataFrame:
    """Read events (``op = 'r'``) of every row of a staged table."""
    return table.select(
        F.lit(C.topic_of(spec.topic)).alias("topic"),
        C.key_json(spec.key, F.col(spec.key)).alias("key_json"),
        C.flat_value_json(_row_columns(spec), "r", spec.topic, _source_ts_ms(), "false").alias("value_json"),
    )


def alert_snapshot_events(alerts: DataFrame) -> DataFrame:
    cols = [(c, F.col(c)) for c in ALERT_COLUMNS]
    return alerts.select(
        F.lit(C.topic_of("ALERTS")).alias("topic"),
        C.key_json("alert_id", F.col("alert_id")).alias("key_json"),
        C.flat_value_json(cols, "r", "ALERTS", _source_ts_ms(), "false").alias("value_json"),
    )


def change_events(old: DataFrame, new: DataFrame, spec: EntitySpec) -> DataFrame:
    """Create, update and delete events between two versions of a table (full outer join on the key)."""
    o = old.select(*[F.col(c).alias("o_" + c) for c in spec.columns])
    n = new.select(*[F.col(c).alias("n_" + c) for c in spec.columns])
    joined = o.join(n, o["o_" + spec.key] == n["n_" + spec.key], "full_outer")
    in_old, in_new = F.col("o_" + spec.key).isNotNull(), F.col("n_" + spec.key).isNotNull()
    same = reduce(lambda a, b: a & b, [F.col("o_" + c).eqNullSafe(F.col("n_" + c)) for c in spec.columns])
    op = (F.when(in_new & ~in_old, F.lit("c"))
          .when(in_old & ~in_new, F.lit("d"))
          .when(~same, F.lit("u")))
    def side(c: str) -> Column:
        return F.when(F.col("_op") == "d", F.col("o_" + c)).otherwise(F.col("n_" + c))

    events = joined.withColumn("_op", op).where(F.col("_op").isNotNull())
    cols = [(c, side(c)) for c in spec.columns]
    deleted = F.when(F.col("_op") == "d", F.lit("true")).otherwise(F.lit("false"))
    return events.select(
        F.lit(C.topic_of(spec.topic)).alias("topic"),
        C.key_json(spec.key, side(spec.key)).alias("key_json"),
        F.col("_op").alias("op"),
        C.flat_value_json(cols, F.col("_op"), spec.topic, _source_ts_ms(), deleted).alias("value_json"),
    )


def two_versions(spark: SparkSession, tables_dir: str, cutoff: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The nine staged tables over the rows that landed before ``cutoff``, and over all rows.

    Each feed is cleaned once. Feeds are staged side by side; one that refers to another waits for it.
    """
    store = TableStore(spark, new_run_folder(spark, "two-versions"))

    def saved(name: str, df: DataFrame) -> DataFrame:
        store.write(name, df)
        return store.read(name)

    staged: dict[str, Future[list[DataFrame]]] = {}

    def versions(spec: EntitySpec) -> list[DataFrame]:
        rows = saved(f"{spec.table}_clean", clean(read_table(spark, tables_dir, spec.raw_table), spec))
        early = rows.where(F.col("ingest_ts") < F.lit(cutoff).cast("timestamp_ntz"))
        known = [{t: staged[t].result()[i] for _, t in spec.references} for i in (0, 1)]
        return [saved(f"{spec.table}_{name}", published_rows(outcomes_of(part, spec, tables), spec))
                for name, part, tables in zip(("old", "new"), (early, rows), known)]

    with ThreadPoolExecutor(len(ENTITIES)) as pool:
        for spec in ENTITIES:
            staged[spec.table] = pool.submit(inheritable_thread_target(versions), spec)
    old, new = ({table: s.result()[i] for table, s in staged.items()} for i in (0, 1))
    return old, new


def published(spark: SparkSession, batches: list[DataFrame]) -> DataFrame:
    """Publish events (topic, key_json, value_json) to their topics, one batch after the other, and read the topics back.

    Besides these columns the result has ``op`` and ``phase``, the number of the batch.
    """
    bus = TableStore(spark, new_run_folder(spark, "topics"))
    for number, events in enumerate(batches):
        topics.publish(bus, events.select("topic", "key_json", "value_json"), number)
    return _union_all([bus.read(topics.MESSAGES, number).select(
        "topic", F.col("key").cast("string").alias("key_json"), F.lit(number).alias("phase"),
        F.get_json_object(F.col("value").cast("string"), "$.__op").alias("op"), F.col("value").cast("string").alias("value_json"))
        for number in range(len(batches))])


def cdc_snapshot_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the staged tables and of the alerts table once, as a flat JSON read event on its table's topic."""
    staging = stage_tables(spark, tables_dir, new_staging(spark, "snapshot"))
    frames = [snapshot_events(staging.table(spec.table), spec) for spec in ENTITIES]
    frames.append(alert_snapshot_events(read_table(spark, tables_dir, "alerts")))
    return published(spark, [_union_all(frames)]).select("topic", "key_json", "value_json")


def cdc_change_publish(spark: SparkSession, tables_dir: str, cutoff: str = MID_YEAR) -> DataFrame:
    """Create, update and delete events between the staged tables at ``cutoff`` and now, on one topic per table."""
    old, new = two_versions(spark, tables_dir, cutoff)
    events = _union_all([change_events(old[s.table], new[s.table], s) for s in ENTITIES])
    return published(spark, [events]).select("topic", "key_json", "op", "value_json")


def initial_capture_events(spark: SparkSession, tables_dir: str, cutoff: str = MID_YEAR) -> list[DataFrame]:
    """The events of a snapshot of the staged tables at ``cutoff``, and those of every change since, for publishing in this order."""
    old, new = two_versions(spark, tables_dir, cutoff)
    return [_union_all([snapshot_events(old[s.table], s) for s in ENTITIES]),
            _union_all([change_events(old[s.table], new[s.table], s) for s in ENTITIES])]


def cdc_initial_capture(spark: SparkSession, tables_dir: str, cutoff: str = MID_YEAR) -> DataFrame:
    """A snapshot of the staged tables at ``cutoff`` (phase 0), then every change since (phase 1), on one topic per table."""
    return published(spark, initial_capture_events(spark, tables_dir, cutoff))
