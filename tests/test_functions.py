"""Cleaning rules on small made-up values, including odd ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions import numeric as N
from ledgerlake.functions import temporal as T
from ledgerlake.functions import text as X


def apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_whitespace_matches_python_isspace():
    assert X.WHITESPACE == "".join(c for c in map(chr, range(0x110000)) if c.isspace())


def test_codes(spark):
    got = apply(spark, X.standardize_code, [" c-1 ", None, "NA", " NA ", "　abc\t", "   ", "a  b", "straße"])
    assert got == ["C-1", None, None, "NA", "ABC", None, "A  B", "STRASSE"]


def test_emails_and_whitespace(spark):
    assert apply(spark, X.standardize_email, ["  Joe@Example.COM ", "no-at-sign", "null"]) == [
        "joe@example.com", "no-at-sign", None]
    assert apply(spark, X.collapse_whitespace, ["\ta  b\n", "   ", "x  y\x1cz", None]) == [
        "a b", None, "x y z", None]


def test_title_case(spark):
    got = apply(spark, X.standardize_name, ["7-eleven", "taxi/limo", "joe's", "McDonalds", "ÉCOLE", "  big   BOX "])
    assert got == ["7-Eleven", "Taxi/Limo", "Joe'S", "Mcdonalds", "École", "Big Box"]


def test_phones(spark):
    got = apply(spark, X.standardize_phone,
                ["(512) 555-0100", "1-512-555-0100", "25125550100", "555-0100", "512-555-0100 x12", "N/A"])
    assert got == ["+15125550100", "+15125550100", None, None, None, None]


def test_dates(spark):
    got = apply(spark, T.parse_date, ["03/04/2025", "04-Mar-2025", "20250304", "13/04/2025", "2025-02-30",
                                      "03/04/85", "junk", "2025-07-18T23:06:49-05:00", "March 4, 2025",
                                      "Mar 4, 2025", " 2025/3/4 ", None])
    d = dt.date
    assert got == [d(2025, 3, 4), d(2025, 3, 4), d(2025, 3, 4), d(2025, 4, 13), None, None, None,
                   d(2025, 7, 18), d(2025, 3, 4), d(2025, 3, 4), d(2025, 3, 4), None]


def test_timestamps(spark):
    got = apply(spark, T.parse_timestamp, ["2025-07-18T19:06:49.5", "2025-07-18T23:06:49-05:00",
                                           "07/18/2025 19:06", None, "", "junk", "2025-01-01T00:58:22.",
                                           "18-Jul-2025 10:30"])
    t = dt.datetime
    assert got == [t(2025, 7, 18, 19, 6, 49), t(2025, 7, 19, 4, 6, 49), t(2025, 7, 18, 19, 6), t(1970, 1, 1),
                   t(1970, 1, 1), t(1970, 1, 1), t(2025, 1, 1, 0, 58, 22), t(2025, 7, 18, 10, 30)]


def test_numbers(spark):
    got = apply(spark, lambda c: N.to_decimal(c, 2), [" 12.5 ", "1e3", "2.675", "-2.675", "1,234.50", "$12",
                                                      "inf", "NaN", "0.125"])
    assert got == [Decimal("12.50"), Decimal("1000.00"), Decimal("2.68"), Decimal("-2.68"), None, None, None,
                   None, Decimal("0.13")]


def test_integers_and_codes(spark):
    assert apply(spark, N.to_integer, ["02134", None, "02134-1234", "02134.0", "+5", "2147483648"]) == [
        2134, None, None, None, 5, None]
    assert apply(spark, N.bad_integer, ["02134", None, "02134-1234", "ZIP?", "NA"]) == [
        False, False, True, True, False]
    assert apply(spark, N.to_whole_number, [" 5411", "5411.0", "ABCD", "54.5", "5.411e3"]) == [
        5411, 5411, None, None, 5411]


def test_impossible_times_in_full(spark):
    texts = ["2024-02-29T10:00:00", "2025-02-29T10:00:00", "2025-01-01 24:00:00", "2025-01-01 23:59:60", "0000-01-01 00:00:00", "9999-12-31 23:59:59"]
    assert apply(spark, T.parse_timestamp_or_null, texts) == [dt.datetime(2024, 2, 29, 10), None, None, None, None, dt.datetime(9999, 12, 31, 23, 59, 59)]
