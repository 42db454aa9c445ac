"""Who customers are: records that belong together, and names on the sanctions list."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected, star_links
from ..operators.similar import similar_texts
from .entities import CUSTOMERS, SANCTIONS
from .staging_jobs import new_staging, stage_tables

#: Customers with the same values in one of these are linked.
SHARED_DETAILS = (("phone",), ("email",), ("name", "dob"))


def customer_groups(customers: DataFrame) -> DataFrame:
    """Each customer's group: all who share contact or identity details, directly or through other customers.

    ``group_id`` is the least customer id of the group. Who shares nothing is a group of one.
    """
    links = reduce(DataFrame.unionByName, (star_links(customers, "customer_id", list(value)) for value in SHARED_DETAILS))
    roots = connected(links)
    groups = roots.groupBy("root").agg(F.min("node").alias("group_id"), F.count("*").alias("group_size"))
    members = roots.join(groups, "root").select(F.col("node").alias("customer_id"), "group_id", "group_size")
    return customers.select("customer_id").join(members, "customer_id", "left").select(
        "customer_id", F.coalesce("group_id", "customer_id").alias("group_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"))


def link_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of customers that share a phone, an e-mail address, or name and birth date: duplicates and households."""
    staged = stage_tables(spark, tables_dir, new_staging(spark, "link-customers"), (CUSTOMERS,))
    return customer_groups(staged.table("customers"))


def sanction_matches(customers: DataFrame, sanctions: DataFrame) -> DataFrame:
    """Customers whose name is at most two characters away from a name on the sanctions list.

    Distinct names are compared; every customer and list entry with them gives a row.
    """
    names = similar_texts(customers.select("name"), sanctions.select("entity_name"))
    listed = sanctions.join(names, F.col("entity_name") == F.col("right"))
    return customers.select("customer_id", "name").join(listed, F.col("name") == F.col("left")).select(
        "customer_id", "sanction_id", "distance", "name", "entity_name", "list_name", "risk_level")


def screen_sanctions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers on the sanctions list by name, small spelling differences included."""
    staged = stage_tables(spark, tables_dir, new_staging(spark, "screening"), (CUSTOMERS, SANCTIONS))
    return sanction_matches(staged.table("customers"), staged.table("sanctions"))
