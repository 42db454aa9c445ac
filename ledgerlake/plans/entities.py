"""Declarative description of the nine banking feeds and their typed tables.

A spec lists, per output column, how the landed text is cleaned, its type
and its limits, plus the entity's key and how several landed versions of one
key are resolved. One generic job (``plans.stage``) runs any spec.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions import numeric as N
from ..functions import temporal as T
from ..functions import text as X

# Arrival order of landed rows: load time, then file, then row in file.
ARRIVAL = ("ingest_ts", "source_file", "rownum_in_file")

# How several landed versions of one key become one row.
MERGE_FIRST_NON_NULL = "merge_first_non_null"  # each column: first non-null value
KEEP_LAST = "keep_last"  # the last valid row wins
KEEP_FIRST = "keep_first"  # only the first row counts, valid or not
DEDUPE_KEEP_LAST = "dedupe_keep_last"  # drop exact repeats, then the last valid row wins


@dataclass(frozen=True)
class FieldSpec:
    name: str
    clean: Callable[[Column], Column]
    dtype: str = "string"
    max_bytes: int | None = None
    max_digits: int | None = None
    max_abs: Decimal | None = None
    required: bool = False
    bad: Callable[[Column], Column] | None = None
    overflow: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class EntitySpec:
    table: str
    key: str
    raw_columns: tuple[str, ...]
    fields: tuple[FieldSpec, ...]
    policy: str
    topic: str
    references: tuple[tuple[str, str], ...] = field(default=())

    @property
    def raw_table(self) -> str:
        return "raw_" + self.table

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields)

    def field(self, name: str) -> FieldSpec:
        return next(f for f in self.fields if f.name == name)


def code(name: str, max_bytes: int, required: bool = False) -> FieldSpec:
    return FieldSpec(name, X.standardize_code, max_bytes=max_bytes, required=required)


def written(name: str, max_bytes: int, required: bool = False) -> FieldSpec:
    return FieldSpec(name, X.as_written, max_bytes=max_bytes, required=required)


def money(name: str) -> FieldSpec:
    """Missing gives 0.00; unreadable text is a reject."""
    return FieldSpec(
        name,
        lambda c: F.when(X.is_missing(c), F.lit(0).cast("decimal(38,2)")).otherwise(N.to_decimal(c, 2)),
        dtype="decimal(10,2)",
        max_abs=Decimal(10) ** 8,
        bad=N.unreadable_number,
        overflow=lambda c: N.number_overflows(c, 2),
    )


def amount(name: str, scale: int, dtype: str, max_abs: Decimal) -> FieldSpec:
    """Unreadable text gives null, not a reject."""
    return FieldSpec(
        name,
        lambda c: N.to_decimal(c, scale),
        dtype=dtype,
        max_abs=max_abs,
        overflow=lambda c: N.number_overflows(c, scale),
    )


CUSTOMERS = EntitySpec(
    table="customers",
    key="customer_id",
    raw_columns=("customer_id", "name", "dob", "kyc_status", "email", "phone", "address", "city", "state", "zip", "country"),
    fields=(
        code("customer_id", 20),
        FieldSpec("name", X.standardize_name, max_bytes=200),
        FieldSpec("dob", T.parse_date, dtype="date"),
        code("kyc_status", 20),
        FieldSpec("email", X.standardize_email, max_bytes=200),
        FieldSpec("phone", X.standardize_phone, max_bytes=15),
        FieldSpec("address", X.collapse_whitespace, max_bytes=400),
        written("city", 60),
        written("state", 60),
        FieldSpec("zip", N.to_integer, dtype="int", max_digits=7, bad=N.bad_integer),
        written("country", 60),
    ),
    policy=MERGE_FIRST_NON_NULL,
    topic="CUSTOMERS",
)

ACCOUNTS = EntitySpec(
    table="accounts",
    key="account_id",
    raw_columns=("account_id", "customer_id", "type", "currency", "balance", "status", "opened_at", "branch_id"),
    fields=(
        code("account_id", 20),
        code("customer_id", 20, required=True),
        FieldSpec("type", X.strip_title, max_bytes=30),
        money("balance"),
        written("currency", 4),
        written("status", 20),
        FieldSpec("opened_at", T.parse_timestamp, dtype="timestamp_ntz"),
        code("branch_id", 20),
    ),
    policy=KEEP_LAST,
    topic="ACCOUNTS",
    references=(("customer_id", "customers"),),
)

MERCHANTS = EntitySpec(
    table="merchants",
    key="merchant_id",
    raw_columns=("merchant_id", "name", "mcc", "category", "city", "state", "country_code"),
    fields=(
        code("merchant_id", 20),
        FieldSpec("name", X.standardize_name, max_bytes=50, required=True),
        FieldSpec("mcc", N.to_whole_number, dtype="int", max_digits=6, bad=N.bad_whole_number),
        FieldSpec("category", X.standardize_name, max_bytes=50),
        written("city", 20),
        written("state", 2),
        written("country_code", 2),
    ),
    policy=KEEP_LAST,
    topic="MERCHANTS",
)

BRANCHES = EntitySpec(
    table="branches",
    key="branch_id",
    raw_columns=("branch_id", "name", "city", "state", "country"),
    fields=(
        code("branch_id", 20),
        FieldSpec("name", X.standardize_name, max_bytes=50, required=True),
        written("city", 20),
        written("state", 2),
        written("country", 20),
    ),
    policy=KEEP_LAST,
    topic="BRANCHES",
)

GEOS = EntitySpec(
    table="geos",
    key="geo_id",
    raw_columns=("geo_id", "ip", "city", "region", "country", "lat", "lon"),
    fields=(
        code("geo_id", 20),
        written("ip", 15, required=True),
        written("city", 20),
        written("region", 2),
        written("country", 20),
        amount("lat", 6, "decimal(9,6)", Decimal(1000)),
        amount("lon", 6, "decimal(9,6)", Decimal(1000)),
    ),
    policy=KEEP_FIRST,
    topic="GEOS",
)

TRANSACTIONS = EntitySpec(
    table="transactions",
    key="txn_id",
    raw_columns=("txn_id", "src_account_id", "dst_account_id", "merchant_id", "amount", "currency", "channel", "ts", "status"),
    fields=(
        code("txn_id", 30),
        code("src_account_id", 20),
        code("dst_account_id", 20),
        code("merchant_id", 20),
        amount("amount", 2, "decimal(10,2)", Decimal(10) ** 8),
        written("currency", 10),
        written("channel", 10),
        FieldSpec("ts", T.parse_timestamp, dtype="timestamp_ntz"),
        code("status", 120),
    ),
    policy=DEDUPE_KEEP_LAST,
    topic="TRANSACTIONS",
)

LOGINS = EntitySpec(
    table="logins",
    key="login_id",
    raw_columns=("login_id", "customer_id", "device_id", "geo_id", "ts", "channel", "result"),
    fields=(
        code("login_id", 30),
        code("customer_id", 20),
        code("device_id", 20),
        code("geo_id", 20),
        written("channel", 10),
        FieldSpec("ts", T.parse_timestamp, dtype="timestamp_ntz"),
        written("result", 120),
    ),
    policy=DEDUPE_KEEP_LAST,
    topic="LOGINS",
)

DEVICES = EntitySpec(
    table="devices",
    key="device_id",
    raw_columns=("device_id", "fingerprint", "os", "model"),
    fields=(
        code("device_id", 30),
        written("fingerprint", 100, required=True),
        code("os", 50),
        written("model", 100, required=True),
    ),
    policy=DEDUPE_KEEP_LAST,
    topic="DEVICES",
)

SANCTIONS = EntitySpec(
    table="sanctions",
    key="sanction_id",
    raw_columns=("sanction_id", "list_name", "entity_name", "risk_level"),
    fields=(
        code("sanction_id", 30),
        written("list_name", 100, required=True),
        FieldSpec("entity_name", X.standardize_name, max_bytes=100, required=True),
        written("risk_level", 10, required=True),
    ),
    policy=DEDUPE_KEEP_LAST,
    topic="SANCTIONS",
)

# Staging order: customers before accounts, whose customer must exist.
ENTITIES = (CUSTOMERS, ACCOUNTS, MERCHANTS, BRANCHES, GEOS, TRANSACTIONS, LOGINS, DEVICES, SANCTIONS)
BY_TABLE = {e.table: e for e in ENTITIES}

# The alerts feed is only refreshed as text and published on the change feed.
ALERT_COLUMNS = ("alert_id", "case_id", "entity_type", "entity_id", "reason_code", "risk_score", "created_ts")
