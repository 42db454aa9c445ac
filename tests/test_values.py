"""Results of whole jobs on a few rows of every feed, made up for the tests, with the values worked out by hand."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import changes, profiles, staging_jobs
from ledgerlake.plans.entities import ALERT_COLUMNS, ENTITIES
from ledgerlake.sources.tables import TableStore, new_run_folder

from test_stage import feed

#: Landed rows by feed: day of the load, row in its file, and the feed's columns.
FEEDS = {
    "customers": [(0, 1, " c-1", "ann  o'neil", "1/2/1980", "verified", "A@X.com ", "212-555-0100", None, "Rome", None, "02134", "IT"),
                  (200, 1, "C-2", "Bo", None, None, None, None, None, None, None, None, None)],
    "accounts": [(0, 1, "a-1", "C-1", "checking", "USD", "1.5", "ACTIVE", None, None), (200, 1, "A-1", "c-1", "checking", "USD", None, "CLOSED", None, None),
                 (200, 2, "A-2", "C-9", "x", "USD", "1", None, None, None)],
    "merchants": [(0, 1, "m-1", "joe's  CAFE", "5411.0", "food/bar", "Bonn", "NY", "US"), (0, 2, "M-1", "Joe's Diner", " 5812", None, "N/A", "NY", "US"),
                  (0, 3, "M-1", "NA", "5812", None, None, None, None), (0, 4, "M-2", "Odd", "54.5", None, None, "New York", None)],
    "branches": [(0, 1, "b-1", "main street", "Rome", None, "IT")],
    "geos": [(0, 1, "g-1", "10.0.0.1", "Rome", None, "IT", "41.9", "12.4999999"), (0, 2, "G-1", "10.0.0.2", "Bonn", None, "DE", "50", "7")],
    "transactions": [(0, 1, "t-1", "a-1", None, "m-1", "12.345", "USD", "CARD", "2025-01-01T10:00:00-05:00", "posted")],
    "logins": [(0, 1, "l-1", "c-1", None, "g-1", "01-Jan-2025 00:02", "WEB", "Success"), (0, 2, "L-1", "C-1", "D-1", "g-1", "junk", "WEB", "null"),
               (1, 1, "L-1 ", "C-1", None, "G-1", "2025-01-01 00:02:00", "WEB", "Success"), (1, 2, None, "C-1", None, None, None, None, None)],
    "devices": [(0, 1, "d-1", "aB9", "ios", "Phone 1"), (0, 2, "D-1", "aB9", "iOS ", "Phone 2"), (1, 1, "D-1", "aB9", "IOS", "Phone 1"), (1, 2, "d-2", None, "x", "None")],
    "sanctions": [(0, 1, "s-1", "LIST", "ivan  PETROV", "High"), (1, 1, "S-1", "LIST", "Ivan Petrow", "low"), (1, 2, "S-2", "LIST", " ", "low")],
}
REJECTS = {"customers": 0, "accounts": 1, "merchants": 2, "branches": 0, "geos": 0, "transactions": 0, "logins": 1, "devices": 1, "sanctions": 1}
EPOCH = dt.datetime(1970, 1, 1)
TWO_PAST = dt.datetime(2025, 1, 1, 0, 2)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feeds"))
    for spec in ENTITIES:
        feed(spark, spec, FEEDS[spec.table]).write.parquet(f"{folder}/{spec.raw_table}.parquet")
    alert = ("AL-1", None, "CUSTOMER", "C-1", "R1", "9.50", "2025-01-01")
    spark.createDataFrame([alert, alert], ", ".join(f"{c} string" for c in ALERT_COLUMNS)).write.parquet(f"{folder}/alerts.parquet")
    bus = [(b'{"ID":"1"}', b'{"A":1,"__op":"c"}', "orcl.APPUSER.GEOS", 1, 0), (b'{"ID":"2"}', b'{"A":', "orcl.APPUSER.GEOS", 0, 5),
           (b'{"ID":"2"}', None, "orcl.APPUSER.GEOS", 0, 6), (b'{"ID":"1"}', b'{"A":2}', "orcl.APPUSER.LOGINS", 0, 0)]
    spark.createDataFrame(bus, "key binary, value binary, topic string, partition int, offset long").write.parquet(f"{folder}/cdc_messages.parquet")
    spark.createDataFrame([("orcl.APPUSER.GEOS", 3), ("orcl.APPUSER.DEVICES", 3)], "topic string, partitions int").write.parquet(f"{folder}/broker_topics.parquet")
    return folder


@pytest.mark.parametrize("job, want", [
    (staging_jobs.stage_merchants, [("M-1", "Joe'S Diner", 5812, None, None, "NY", "US")]),
    (staging_jobs.stage_logins, [("L-1", "C-1", "D-1", "G-1", "WEB", EPOCH, None)]),  # the repeat of the first version doesn't bring it back
    (staging_jobs.stage_devices, [("D-1", "aB9", "IOS", "Phone 2")]),
    (staging_jobs.stage_sanctions, [("S-1", "LIST", "Ivan Petrow", "low")]),
    (staging_jobs.stage_geos, [("G-1", "10.0.0.1", "Rome", None, "IT", Decimal("41.900000"), Decimal("12.500000"))]),
], ids=["merchants", "logins", "devices", "sanctions", "geos"])
def test_staged_rows(spark, tables, job, want):
    assert [tuple(r) for r in job(spark, tables).collect()] == want


def test_stage_all_counts_and_fails_before_writing_if_asked(spark, tables):
    found = {r.table: (r.rows, r.rejects) for r in staging_jobs.stage_all(spark, tables).collect()}
    assert found == {t: (2 if t == "customers" else 1, n) for t, n in REJECTS.items()}
    staging = staging_jobs.new_staging(spark, "test-fail")
    with pytest.raises(staging_jobs.RejectsFound, match="merchants: 2 rejects"):
        staging_jobs.stage_tables(spark, tables, staging, fail_on_rejects=True)
    assert not any(staging.store.exists(s.table) for s in ENTITIES)


def test_missing_required_values(spark, tables):
    found = {(r.table, r.column): r.missing_rows for r in profiles.check_not_null(spark, tables).collect()}
    missing = {("merchants", "name"): 1, ("logins", "login_id"): 1, ("devices", "fingerprint"): 1, ("devices", "model"): 1, ("sanctions", "entity_name"): 1}
    assert {k: n for k, n in found.items() if n} == missing and len(found) == 18


def test_feed_health(spark, tables):
    found = {r.topic.rsplit(".", 1)[-1]: tuple(r)[1:] for r in changes.cdc_feed_health(spark, tables).collect()}
    assert len(found) == 10
    assert found["GEOS"] == (True, 3, True, 0, 5, '{"ID":"2"}', '{"A":')
    assert found["LOGINS"] == (False, 1, False, 0, 0, '{"ID":"1"}', '{"A":2}')
    assert found["DEVICES"] == (True, 0, False, None, None, None, None) and found["ALERTS"][:3] == (False, 0, False)


def _plain(row):
    return {k: v for k, v in json.loads(row).items() if k != "__source_ts_ms"}


def test_snapshot_events(spark, tables):
    rows = changes.cdc_snapshot_publish(spark, tables).collect()
    assert len(rows) == 10 + 2 and sum(r.topic == "orcl.APPUSER.ALERTS" for r in rows) == 2
    event = {r.topic: r for r in rows}["orcl.APPUSER.TRANSACTIONS"]
    assert json.loads(event.key_json) == {"TXN_ID": "T-1"}
    body = _plain(event.value_json)
    assert body.pop("TS")[:19] == "2025-01-01T15:00:00"
    assert body == {"TXN_ID": "T-1", "SRC_ACCOUNT_ID": "A-1", "DST_ACCOUNT_ID": None, "MERCHANT_ID": "M-1", "AMOUNT": 12.35, "CURRENCY": "USD",
                    "CHANNEL": "CARD", "STATUS": "POSTED", "__op": "r", "__table": "TRANSACTIONS", "__deleted": "false"}


def test_captured_events_lead_from_the_old_tables_to_the_new_ones(spark, tables):
    events = changes.cdc_initial_capture(spark, tables).collect()
    later = {(json.loads(r.key_json).popitem()[1], r.op) for r in events if r.phase == 1}
    assert later == {("C-2", "c"), ("A-1", "u")}
    state = {}
    for r in sorted(events, key=lambda r: r.phase):
        state[r.topic, r.key_json] = {k: v for k, v in _plain(r.value_json).items() if k[:2] != "__"}
    now = {(r.topic, r.key_json): {k: v for k, v in _plain(r.value_json).items() if k[:2] != "__"}
           for r in changes.cdc_snapshot_publish(spark, tables).collect() if "ALERTS" not in r.topic}
    assert state == now


def test_ensure_creates_a_table_once(spark):
    store = TableStore(spark, new_run_folder(spark, "test-ensure"))
    schema = spark.range(1).schema
    store.ensure("t", schema)
    assert store.read("t").count() == 0
    store.write("t", spark.range(3))
    store.ensure("t", schema)
    assert store.read("t").agg(F.count("*")).first()[0] == 3
