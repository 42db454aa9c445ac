"""Conform-and-upsert semantics on small made-up feeds."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.operators.merge import upsert
from ledgerlake.plans import entities as E
from ledgerlake.plans.stage import stage, stage_outcomes
from ledgerlake.plans.staging_jobs import Staging, accounting_of, publish
from ledgerlake.sources.tables import TableStore, new_run_folder

T0 = dt.datetime(2025, 1, 2, 3, 0, 0)


def feed(spark, spec, rows):
    """Landed rows: (load index, row number, *business text columns)."""
    data = [(T0 + dt.timedelta(days=load), f"/landing/{spec.table}/f{load}.csv", n, *vals) for load, n, *vals in rows]
    schema = "ingest_ts timestamp_ntz, source_file string, rownum_in_file bigint, " + ", ".join(
        f"{c} string" for c in spec.raw_columns)
    return spark.createDataFrame(data, schema)


def txn(t_id, amount="1.00", status="POSTED"):
    return [t_id, "ACC-1", None, "MRC-1", amount, "USD", "CARD", "2025-01-01T00:00:00", status]


def test_transactions_a_b_a_ends_on_b(spark):
    raw = feed(spark, E.TRANSACTIONS, [(0, 1, *txn("t-1", "1.00")), (0, 2, *txn("T-1 ", "2.00")),
                                       (1, 1, *txn("t-1", "1.00"))])
    out = stage(raw, E.TRANSACTIONS).collect()
    assert [(r.txn_id, r.amount) for r in out] == [("T-1", Decimal("2.00"))]


def test_accounts_a_b_a_ends_on_a_and_orphans_rejected(spark):
    cust = feed(spark, E.CUSTOMERS, [(0, 1, "C-1", "ann", None, None, None, None, None, None, None, None, None)])
    customers = stage(cust, E.CUSTOMERS)
    def acc(bal, c="C-1"):
        return ["A-1", c, "checking", "USD", bal, "ACTIVE", "2020-01-01", "B-1"]
    raw = feed(spark, E.ACCOUNTS, [(0, 1, *acc("1")), (0, 2, *acc("2")), (1, 1, *acc("1")), (1, 2, "A-2", "C-9",
                                    "x", "USD", "1", "ACTIVE", None, None)])
    outcomes = stage_outcomes(raw, E.ACCOUNTS, {"customers": customers})
    published = outcomes.where("outcome = 'published'").collect()
    assert [(r.account_id, r.balance) for r in published] == [("A-1", Decimal("1.00"))]
    rejected = outcomes.where("outcome = 'rejected'").collect()
    assert [(r.account_id, r.rules) for r in rejected] == [("A-2", ["orphan_customer_id"])]


def test_customers_first_non_null_and_bad_zip(spark):
    rows = [(0, 1, "c-1", "x", None, None, None, None, None, None, None, "02134", None),
            (0, 2, "C-1", "y", None, None, None, "(512) 555-0100", None, None, None, None, None),
            (1, 1, "C-1", "z", None, None, None, None, None, None, None, "02134-1234", None)]
    outcomes = stage_outcomes(feed(spark, E.CUSTOMERS, rows), E.CUSTOMERS)
    pub = outcomes.where("outcome = 'published'").collect()
    assert [(r.customer_id, r.name, r.phone, r.zip) for r in pub] == [("C-1", "X", "+15125550100", 2134)]
    rej = outcomes.where("outcome = 'rejected'").collect()
    assert [(r.customer_id, r.rules, r.rownum_in_file) for r in rej] == [("C-1", ["bad_zip"], 1)]


def test_geos_keep_first_row_whole(spark):
    rows = [(0, 1, "g-1", "10.0.0.1", "a", "NY", "US", None, "1"), (1, 1, "G-1", "10.0.0.1", "a", "NY", "US", "5", "1"),
            (1, 2, None, "10.0.0.2", None, None, None, None, None)]
    out = stage(feed(spark, E.GEOS, rows), E.GEOS).collect()
    assert [(r.geo_id, r.lat) for r in out] == [("G-1", None)]


def test_limits_rejected(spark):
    rows = [(0, 1, "B-1", "main", "Boise", "Idaho", "US"), (0, 2, "B-2", "main", "Boise", "ID", "US")]
    outcomes = stage_outcomes(feed(spark, E.BRANCHES, rows), E.BRANCHES)
    rej = outcomes.where("outcome = 'rejected'").collect()
    assert [(r.branch_id, r.rules) for r in rej] == [("B-1", ["too_long_state"])]
    raw = feed(spark, E.TRANSACTIONS, [(0, 1, *txn("T-9", "99999999.995"))])
    rej = stage_outcomes(raw, E.TRANSACTIONS).where("outcome = 'rejected'").collect()
    assert rej[0].rules == ["out_of_range_amount"]


def test_upsert_overwrites_with_nulls_and_keeps_target_only_keys(spark):
    target = spark.createDataFrame([("k1", "a"), ("k2", "b")], "k string, v string")
    source = spark.createDataFrame([("k1", None), ("k3", "c")], "k string, v string")
    assert sorted(tuple(r) for r in upsert(target, source, "k").collect()) == [
        ("k1", None), ("k2", "b"), ("k3", "c")]


def test_row_accounting_adds_up_and_rerun_is_idempotent(spark, sf001):
    from ledgerlake.sources.tables import read_table

    staging = Staging(spark, TableStore(spark, new_run_folder(spark, "test-rerun")))
    specs = (E.CUSTOMERS, E.ACCOUNTS, E.TRANSACTIONS, E.GEOS)
    for _ in range(2):
        for spec in specs:
            publish(staging, spec, read_table(spark, sf001, spec.raw_table))
    assert staging.store.latest_version("transactions") == 1
    first = staging.store.read("transactions", 0)
    again = staging.store.read("transactions", 1)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    frames = [staging.outcomes(s.table).select("table", "outcome", "rows", "dropped", "superseded") for s in specs]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    totals = {r["table"]: r["n"] for r in out.groupBy("table").agg(
        F.sum(F.col("rows") + F.col("dropped") + F.col("superseded")).alias("n")).collect()}
    for spec in specs:
        assert totals[spec.table] == read_table(spark, sf001, spec.raw_table).count()
