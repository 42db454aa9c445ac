"""Change-message encodings and a publish-then-decode round trip on made-up rows."""

import base64
import datetime as dt
import threading
from decimal import Decimal, localcontext

from pyspark.sql import functions as F

from ledgerlake.functions import cdc as C
from ledgerlake.plans import changes as CH
from ledgerlake.plans.entities import BRANCHES, ENTITIES


def test_base64_decimal_and_epoch(spark):
    df = spark.createDataFrame([("AQI=",), ("/w==",), ("not base64!",)], "v string")
    assert [r[0] for r in df.select(C.base64_decimal("v", 2)).collect()] == [Decimal("2.58"), Decimal("-0.01"), None]
    ms = spark.createDataFrame([(1752865609000,)], "ms bigint")
    assert ms.select(C.epoch_millis_to_timestamp("ms")).collect()[0][0] == dt.datetime(2025, 7, 18, 19, 6, 49)


def test_wide_base64_decimals(spark):
    values = [0, 1, -1, 2**63 - 1, 2**63, -2**63, -2**63 - 1, 2**64, -2**64, 10**25 + 7, -(10**35), 10**36 - 1, -(10**36) + 1, 10**38, 2**127 - 1, 2**200, -2**127]
    encoded = lambda v: base64.b64encode(v.to_bytes((v if v >= 0 else ~v).bit_length() // 8 + 1, "big", signed=True)).decode()
    df = spark.createDataFrame([(i, encoded(v)) for i, v in enumerate(values)] + [(99, "not base64!"), (100, None), (101, "")], "i int, v string")
    found = {r.i: (r.d, r.o) for r in df.select("i", C.base64_decimal("v", 2).alias("d"), C.decimal_overflows("v", 2).alias("o")).collect()}
    with localcontext() as exact:
        exact.prec = 60
        want = {i: (Decimal(v).scaleb(-2), False) if abs(v) < 10**38 else (None, True) for i, v in enumerate(values)}
    assert found == want | {i: (None, False) for i in (99, 100, 101)}


def test_strict_json_object(spark):
    texts = ['{"a":1}', ' {"a":1}  ', '{"a":1} x', '{"a":1', '[1]', '5', '{"a":1}, {"b":2}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(C.parse_object("t").isNotNull()).collect()] == [
        True, True, False, False, False, False, False]


def test_decode_kinds(spark):
    # Made-up messages: a record, a tombstone, truncated JSON and invalid UTF-8 bytes.
    rows = [(b'{"ID":"1"}', b'{"ID":"1","__op":"u","__table":"T","__source_ts_ms":5,"__deleted":"false"}', 0),
            (b'{"ID":"1"}', None, 1), (b'{"ID":"2"}', b'{"ID":"2","__op', 2), (b'{"ID":"3"}', b'{"A":"\xff"}', 3)]
    df = spark.createDataFrame([(k, v, "t", 0, o) for k, v, o in rows],
                               "key binary, value binary, topic string, partition int, offset bigint")
    out = CH.decode(df).orderBy("offset").collect()
    assert [r.kind for r in out] == ["record", "tombstone", "invalid", "invalid"]
    assert (out[0].op, out[0].tbl, out[0].source_ts_ms, out[0].deleted) == ("u", "T", 5, False)
    assert out[3].fallback_text == '{"A":""}'


def test_change_events_replay_to_new_version(spark):
    old = spark.createDataFrame([("B-1", "One", "X", "ID", "US"), ("B-2", "Two", "Y", "ID", "US")],
                                "branch_id string, name string, city string, state string, country string")
    new = spark.createDataFrame([("B-1", "One", None, "ID", "US"), ("B-3", "Three", "Z", "ID", "US")], old.schema)
    events = CH.change_events(old, new, BRANCHES).collect()
    assert sorted((e.key_json, e.op) for e in events) == [
        ('{"BRANCH_ID":"B-1"}', "u"), ('{"BRANCH_ID":"B-2"}', "d"), ('{"BRANCH_ID":"B-3"}', "c")]
    parsed = spark.createDataFrame([(e.value_json,) for e in events], "v string").select(
        F.from_json("v", "BRANCH_ID string, CITY string, __op string, __deleted string").alias("j")).select("j.*")
    assert sorted(tuple(r) for r in parsed.collect()) == [
        ("B-1", None, "u", "false"), ("B-2", "Y", "d", "true"), ("B-3", "Z", "c", "false")]


def test_feeds_are_staged_side_by_side(spark, data_dir, monkeypatch):
    meeting, clean = threading.Barrier(3, timeout=60), CH.clean

    def clean_together(raw, spec):
        meeting.wait()  # goes on only when three feeds are there
        return clean(raw, spec)

    monkeypatch.setattr(CH, "clean", clean_together)
    old, new = CH.two_versions(spark, f"{data_dir}/sf0.001", CH.MID_YEAR)
    assert list(old) == list(new) == [spec.table for spec in ENTITIES]
