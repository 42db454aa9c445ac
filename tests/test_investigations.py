"""Money flow, alert tracing and impossible journeys on small rows made up for the tests."""

from datetime import datetime
from decimal import Decimal as D

from ledgerlake.plans import investigations as V

ACCOUNTS = "account_id string, customer_id string, balance decimal(10,2), currency string"
TRANSACTIONS = "txn_id string, src_account_id string, dst_account_id string, amount decimal(10,2), currency string, status string"
LOGINS = "login_id string, customer_id string, geo_id string, ts timestamp_ntz"


def _accounts(spark):
    return spark.createDataFrame([("A1", "C1", D(10), "usd"), ("A2", "C1", D(5), "USD "), ("A3", "C2", D(-1), None)], ACCOUNTS)


def _transactions(spark):
    return spark.createDataFrame([
        ("T1", "A1", "A2", D(7), "USD", "POSTED"), ("T2", "A1", "A3", None, "EUR", "POSTED"), ("T3", "A1", "A3", D(9), "USD", "FAILED"),
        ("T4", "A9", "A3", D(-2), None, "POSTED"), ("T5", None, None, D(3), "USD", "POSTED")], TRANSACTIONS)


def test_money_flow_counts_both_sides_and_keeps_currencies_apart(spark):
    found = {(r.customer_id, r.currency): tuple(r)[2:] for r in V.money_flow(_accounts(spark), _transactions(spark)).collect()}
    assert found == {("C1", "USD"): (2, D(15), 1, D(7), 1, D(7)), ("C1", "EUR"): (0, D(0), 1, D(0), 0, D(0)),
                     ("C2", "EUR"): (0, D(0), 0, D(0), 1, D(0)), ("C2", None): (1, D(-1), 0, D(0), 1, D(-2))}


def test_alerts_lead_to_customers_and_none_is_lost(spark):
    rows = [("a1", " c1 "), ("a1", "C1"), ("a2", "A3"), ("a3", "T1"), ("a4", "L1"), ("a5", "T4"), (None, "X"), (None, None), ("a6", "L2")]
    alerts = V.clean_alerts(spark.createDataFrame([(a, None, "LOGIN", e, "R", "7.5", None) for a, e in rows],
                                                  "alert_id string, case_id string, entity_type string, entity_id string, reason_code string, risk_score string, created_ts string"))
    logins = spark.createDataFrame([("L1", "C2", "G", None), ("L2", "C9", "G", None)], LOGINS)
    customers = spark.createDataFrame([("C1",), ("C2",)], "customer_id string")
    found = V.resolved_alerts(alerts, customers, _accounts(spark), _transactions(spark), logins).collect()
    assert sorted(((r.alert_id, r.entity_id, r.found_in, r.customer_id) for r in found), key=str) == sorted([
        ("A1", "C1", "customers", "C1"), ("A2", "A3", "accounts", "C2"), ("A3", "T1", "transactions", "C1"), ("A4", "L1", "logins", "C2"),
        ("A5", "T4", "transactions", None), (None, "X", None, None), (None, None, None, None), ("A6", "L2", "logins", None)], key=str)


def test_journeys_are_compared_with_the_login_directly_before(spark):
    geos = spark.createDataFrame([("NY", D("40.7"), D("-74")), ("LA", D("34.05"), D("-118.25")), ("BAD", D(95), D(0)), ("NONE", None, D(0))],
                                 "geo_id string, lat decimal(9,6), lon decimal(9,6)")
    at = lambda *x: datetime(2025, 3, *x)
    logins = spark.createDataFrame([
        ("1", "C1", "NY", at(1, 23, 0)), ("2", "C1", "LA", at(2, 0, 30)), ("3", "C1", "BAD", at(2, 1, 0)), ("4", "C1", "LA", at(2, 2, 0)),
        ("5", "C1", "NY", at(2, 9, 0)), ("6", "C1", "LA", at(2, 9, 0)), ("7", "C2", "NY", at(2, 9, 0)), ("8", None, "LA", at(2, 9, 0)),
        ("9", "C2", "LA", datetime(1970, 1, 1)), ("A", "C2", "NONE", at(3, 9, 0)), ("B", "C2", "LA", at(5, 9, 0))], LOGINS)
    found = {r.login_id: (r.previous_login_id, round(r.km, -2)) for r in V.impossible_journeys(logins, geos).collect()}
    assert found == {"2": ("1", 3900.0), "6": ("5", 3900.0)}
