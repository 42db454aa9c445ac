"""Single odd values, made up for the tests, neither stop a job nor lose rows."""

import base64
import datetime as dt
import json

from ledgerlake.functions.numeric import integer_digits
from ledgerlake.plans import changes
from ledgerlake.plans import entities as E
from ledgerlake.plans.staging_jobs import Staging, publish
from ledgerlake.sources.tables import TableStore, new_run_folder

from test_stage import feed

COLUMNS = ("a", "b", "c")


def staging(spark):
    return Staging(spark, TableStore(spark, new_run_folder(spark, "test-odd")))


def customer(key, address="1 Main St", zip_code="10001"):
    return [key, "Ann Lee", "1980-01-02", "VERIFIED", "ann@example.com", "2125550100", address, "New York", "NY", zip_code, "US"]


def test_least_integer_has_ten_digits(spark):
    values = spark.createDataFrame([(-2147483648,), (0,), (99999,), (None,)], "n int")
    assert [r[0] for r in values.select(integer_digits("n")).collect()] == [10, 1, 5, None]


def test_least_integer_as_zip_is_rejected(spark):
    store = staging(spark)
    raw = feed(spark, E.CUSTOMERS, [(0, 1, *customer("C-1", zip_code="-2147483648")), (0, 2, *customer("C-2"))])
    assert [r.customer_id for r in publish(store, E.CUSTOMERS, raw).collect()] == ["C-2"]
    assert store.rejects("customers").count() == 1


def test_an_empty_feed_gives_an_empty_table(spark):
    store = staging(spark)
    assert publish(store, E.MERCHANTS, feed(spark, E.MERCHANTS, [])).count() == 0
    assert store.rejects("merchants").count() == 0


def message(offset, value):
    topic = "orcl.APPUSER.TRANSACTIONS"
    return (bytearray(b'{"TXN_ID":"T"}'), bytearray(value.encode()), topic, 0, offset, dt.datetime(2025, 1, 1))


def test_decoding_survives_odd_messages(spark):
    amount = lambda n: base64.b64encode(n.to_bytes(8, "big", signed=True)).decode()
    row = {"TXN_ID": "T", "AMOUNT": amount(1234), "TS": 0, "__op": "c", "__deleted": "false"}
    values = [json.dumps(row), json.dumps(row | {"AMOUNT": amount(10**12)}), json.dumps(row | {"TS": 9 * 10**18}),
              '{"TXN_ID":"first",' + json.dumps(row)[1:]]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp_ntz"
    messages = spark.createDataFrame([message(i, v) for i, v in enumerate(values)], schema)
    rows = {r.offset: r for r in changes.decode_transactions(messages).collect()}
    assert str(rows[0].amount) == "12.34" and rows[0].ts == dt.datetime(1970, 1, 1)
    assert rows[1].amount is None and rows[2].ts is None and rows[3].txn_id == "T"
    assert {r.kind for r in changes.decode(messages).collect()} == {changes.RECORD}
