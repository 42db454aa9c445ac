"""Questions that compliance staff ask of the staged tables: whose alert, whose money, whose impossible journey."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import numeric as N
from ..functions import temporal as T
from ..functions import text as X
from ..sources.tables import read_table
from .entities import ACCOUNTS, CUSTOMERS, GEOS, LOGINS, TRANSACTIONS
from .staging_jobs import new_staging, stage_tables

EARTH_KM = 6371.0
#: Nobody travels faster than an airliner.
MOST_KM_PER_HOUR = 1000
#: Two places nearer than this are the same one.
SAME_PLACE_KM = 0.001


# ---------------------------------------------------------------- money flow


def money_flow(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per customer and currency: accounts and their balance, and posted money sent and received.

    Transactions are summed per account before they meet the accounts, so a
    busy account costs one row a task in the shuffle.
    """
    money = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(20,2)")
    none, nothing = F.lit(0).cast("bigint"), F.lit(0).cast("decimal(20,2)")
    one, amount = F.lit(1).cast("bigint"), money(F.col("amount"))
    side = lambda account, sent: F.struct(
        F.col(account).alias("account"),
        (one if sent else none).alias("sent_txns"), (amount if sent else nothing).alias("sent_amount"),
        (none if sent else one).alias("received_txns"), (nothing if sent else amount).alias("received_amount"))
    sums = ("sent_txns", "sent_amount", "received_txns", "received_amount")
    moved = (transactions.where(F.col("status") == "POSTED")
             .select(X.standardize_code("currency").alias("currency"),
                     F.explode(F.array(side("src_account_id", True), side("dst_account_id", False))).alias("side"))
             .select("currency", "side.*").where(F.col("account").isNotNull())
             .groupBy("account", "currency").agg(*(F.sum(c).alias(c) for c in sums)))
    owners = accounts.select(F.col("account_id").alias("account"), "customer_id")
    flows = moved.join(owners, "account").select("customer_id", "currency", none.alias("accounts"), nothing.alias("balance"), *sums)
    held = accounts.select("customer_id", X.standardize_code("currency").alias("currency"), one.alias("accounts"),
                           money(F.col("balance")).alias("balance"), none.alias("sent_txns"), nothing.alias("sent_amount"),
                           none.alias("received_txns"), nothing.alias("received_amount"))
    return held.unionByName(flows).groupBy("customer_id", "currency").agg(
        F.sum("accounts").alias("accounts"), F.sum("balance").cast("decimal(20,2)").alias("balance"),
        *(F.sum(c).cast("decimal(20,2)" if c.endswith("amount") else "bigint").alias(c) for c in sums))


def customer_money_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's balances, and money sent and received over all their accounts, per currency."""
    staged = stage_tables(spark, tables_dir, new_staging(spark, "money-flow"), (CUSTOMERS, ACCOUNTS, TRANSACTIONS))
    return money_flow(staged.table("accounts"), staged.table("transactions"))


# ---------------------------------------------------------------- alerts


def clean_alerts(alerts: DataFrame) -> DataFrame:
    """Distinct alerts with clean ids, codes, score and time."""
    codes = ("alert_id", "case_id", "entity_type", "entity_id", "reason_code")
    return alerts.select(*(X.standardize_code(c).alias(c) for c in codes), N.to_decimal("risk_score", 2).alias("risk_score"),
                         T.parse_timestamp("created_ts").alias("created_ts")).distinct()


def resolved_alerts(alerts: DataFrame, customers: DataFrame, accounts: DataFrame, transactions: DataFrame, logins: DataFrame) -> DataFrame:
    """Clean ``alerts`` with the table that their entity id was found in, and the customer that it leads to.

    The written entity type can be wrong, so the id is looked up in all four
    tables, in this order. Only rows that an alert names are carried on. Every
    alert stays, with nulls where nothing is found.
    """
    named = alerts.select(F.col("entity_id").alias("entity")).where("entity is not null").distinct()

    def found(table: DataFrame, rank: int, name: str, key: str, owner: str) -> DataFrame:
        return table.select(F.col(key).alias("entity"), F.lit(rank).alias("rank"), F.lit(name).alias("found_in"),
                            F.col(owner).alias("owner")).join(named, "entity", "left_semi")

    of_account = accounts.select(F.col("account_id").alias("owner"), "customer_id")
    paid = found(transactions, 3, "transactions", "txn_id", "src_account_id").join(of_account, "owner", "left")
    every = (found(customers, 1, "customers", "customer_id", "customer_id")
             .unionByName(found(accounts, 2, "accounts", "account_id", "customer_id"))
             .unionByName(paid.select("entity", "rank", "found_in", F.col("customer_id").alias("owner")))
             .unionByName(found(logins, 4, "logins", "login_id", "customer_id")))
    first = every.groupBy("entity").agg(F.min_by(F.struct("found_in", "owner"), "rank").alias("first")).select("entity", "first.*")
    known = customers.select("customer_id")
    owned = first.join(known, F.col("owner") == F.col("customer_id"), "left").select(F.col("entity").alias("of"), "found_in", "customer_id")
    return alerts.join(owned, F.col("entity_id") == F.col("of"), "left").drop("of")


def resolve_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each compliance alert with the customer it concerns, through the account, transaction or login it names."""
    staged = stage_tables(spark, tables_dir, new_staging(spark, "alerts"), (CUSTOMERS, ACCOUNTS, TRANSACTIONS, LOGINS))
    return resolved_alerts(clean_alerts(read_table(spark, tables_dir, "alerts")),
                           *(staged.table(t) for t in ("customers", "accounts", "transactions", "logins")))


# ---------------------------------------------------------------- logins


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance between two places given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def impossible_journeys(logins: DataFrame, geos: DataFrame) -> DataFrame:
    """Logins too far from the customer's login before them for the time between the two.

    Logins are ordered within each customer's day. The first of a day looks
    back to the last of the customer's day before it, taken from one row a day,
    so no task has to order all logins of a busy customer.
    """
    places = geos.select("geo_id", F.col("lat").cast("double").alias("lat"), F.col("lon").cast("double").alias("lon")).where(
        "lat between -90 and 90 and lon between -180 and 180")
    placed = (logins.where(F.col("customer_id").isNotNull() & (F.col("ts") != F.lit(T.EPOCH).cast("timestamp_ntz")))
              .join(places, "geo_id")
              .select("customer_id", F.to_date("ts").alias("day"), F.struct("ts", "login_id", "lat", "lon").alias("login")))
    days = (placed.groupBy("customer_id", "day").agg(F.max("login").alias("last"))
            .select("customer_id", "day", F.lag("last").over(Window.partitionBy("customer_id").orderBy("day")).alias("day_before")))
    within = F.lag("login").over(Window.partitionBy("customer_id", "day").orderBy("login"))
    pairs = (placed.withColumn("earlier", within).join(days, ["customer_id", "day"])
             .select("customer_id", "login", F.coalesce("earlier", "day_before").alias("earlier")).where(F.col("earlier").isNotNull()))
    km = distance_km(*(F.col(c) for c in ("earlier.lat", "earlier.lon", "login.lat", "login.lon")))
    found = pairs.select("login.login_id", "customer_id", "login.ts", F.col("earlier.login_id").alias("previous_login_id"),
                         F.col("earlier.ts").alias("previous_ts"), km.alias("km"))
    flight = F.make_dt_interval(secs=(F.col("km") * 3600 / MOST_KM_PER_HOUR).cast("decimal(18,6)"))
    return found.where(F.when(F.col("ts") == F.col("previous_ts"), F.col("km") > SAME_PLACE_KM)
                       .otherwise(flight > F.col("ts") - F.col("previous_ts")))


def login_travel_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins of a customer from two places too far apart for the time between them."""
    staged = stage_tables(spark, tables_dir, new_staging(spark, "travel"), (GEOS, LOGINS))
    return impossible_journeys(staged.table("logins"), staged.table("geos"))
