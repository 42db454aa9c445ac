"""Data-quality checks and profiles of the landed feeds and staged tables.

All of them are aggregations that combine map-side before their shuffle;
per-column profiles compute every column of a table in one pass (one global
aggregate) and then explode the single result row into one row per column.
Where a count is compared with a table total, the totals are a handful of
rows (one per table) and are the only side ever broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import temporal as T
from ..functions import text as X
from ..functions.numeric import integer_digits
from ..sources.tables import read_table
from .entities import ALERT_COLUMNS, ARRIVAL, BY_TABLE, CUSTOMERS, ENTITIES, EntitySpec
from .stage import clean, stage
from .staging_jobs import new_staging, stage_tables

# Required values per feed beyond its id.
REQUIRED = {
    "accounts": ("customer_id",),
    "merchants": ("name",),
    "branches": ("name",),
    "geos": ("ip",),
    "devices": ("fingerprint", "model"),
    "sanctions": ("list_name", "entity_name", "risk_level"),
}

# References between staged tables: (source table, column, referenced table).
RELATIONS = (
    ("accounts", "customer_id", "customers"),
    ("accounts", "branch_id", "branches"),
    ("transactions", "src_account_id", "accounts"),
    ("transactions", "dst_account_id", "accounts"),
    ("transactions", "merchant_id", "merchants"),
    ("logins", "customer_id", "customers"),
    ("logins", "device_id", "devices"),
    ("logins", "geo_id", "geos"),
)

# Reference columns profiled for heavy hitters.
HOT_KEY_COLUMNS = (
    ("transactions", "merchant_id"),
    ("transactions", "src_account_id"),
    ("logins", "customer_id"),
    ("logins", "device_id"),
    ("logins", "geo_id"),
)
HOT_SHARE = 0.01

# Date and time columns whose unreadable values fall back to null or the epoch.
TEMPORAL_COLUMNS = (
    ("customers", "dob"),
    ("accounts", "opened_at"),
    ("transactions", "ts"),
    ("logins", "ts"),
)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for more in frames[1:]:
        out = out.unionByName(more)
    return out


def _raw(spark: SparkSession, tables_dir: str, spec: EntitySpec) -> DataFrame:
    return read_table(spark, tables_dir, spec.raw_table)


def _per_column(table: str, agg_source: DataFrame, rows: list[Column]) -> DataFrame:
    """One global aggregate whose struct columns become one output row each."""
    one = agg_source.agg(*[r.alias(f"c{i}") for i, r in enumerate(rows)])
    return one.select(F.explode(F.array(*[F.col(f"c{i}") for i in range(len(rows))])).alias("r")).select(
        F.lit(table).alias("table"), "r.*")


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed ids on two or more rows, and the null id, per feed, before deduplication."""
    frames = []
    for spec in ENTITIES:
        ids = _raw(spark, tables_dir, spec).select(X.standardize_code(spec.key).alias("id"))
        counted = ids.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
        frames.append(counted.where(F.col("id").isNull() | (F.col("rows") >= 2))
                      .select(F.lit(spec.table).alias("table"), "id", "rows"))
    return _union_all(frames)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows missing each required value (after cleaning), repeats included."""
    frames = []
    for spec in ENTITIES:
        cleaned = clean(_raw(spark, tables_dir, spec), spec)
        columns = (spec.key,) + REQUIRED.get(spec.table, ())
        rows = [F.struct(F.lit(c).alias("column"), F.count_if(F.col(c).isNull()).alias("missing_rows"))
                for c in columns]
        frames.append(_per_column(spec.table, cleaned, rows))
    return _union_all(frames)


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed account rows whose cleaned customer is not a staged customer."""
    customers = stage(_raw(spark, tables_dir, CUSTOMERS), CUSTOMERS).select("customer_id")
    accounts = read_table(spark, tables_dir, "raw_accounts").select(
        *ARRIVAL, X.standardize_code("account_id").alias("account_id"),
        X.standardize_code("customer_id").alias("customer_id"))
    return accounts.where(F.col("customer_id").isNotNull()).join(customers, "customer_id", "left_anti").select(
        *ARRIVAL, "account_id", "customer_id")


def _limit_rows(spec: EntitySpec) -> list[Column]:
    rows = []
    for f in spec.fields:
        c = F.col(f.name)
        if f.max_bytes is not None:
            over = F.count_if(X.utf8_bytes(c) > f.max_bytes)
            size = F.max(X.utf8_bytes(c))
        elif f.max_abs is not None or f.max_digits is not None:
            cond = F.lit(False)
            if f.max_abs is not None:
                cond = cond | (F.abs(c) >= F.lit(f.max_abs))
            if f.max_digits is not None:
                cond = cond | (integer_digits(c) > f.max_digits)
            over = F.count_if(c.isNotNull() & cond)
            size = F.max(integer_digits(c))
        else:
            continue
        rows.append(F.struct(F.lit(f.name).alias("column"), over.cast("bigint").alias("over_rows"),
                             size.cast("int").alias("max_size")))
    return rows


def check_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned values beyond the typed tables' length and digit limits, per column, before deduplication."""
    frames = [_per_column(spec.table, clean(_raw(spark, tables_dir, spec), spec), _limit_rows(spec))
              for spec in ENTITIES]
    return _union_all(frames)


def referential_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References between staged tables that point at missing ids.

    References are first counted per id (skew-safe, map-side combined), so the
    join with the referenced ids is between two tables unique per id.
    """
    needed = tuple(BY_TABLE[t] for t in ("customers", "accounts", "branches", "merchants", "devices", "geos",
                                          "transactions", "logins"))
    staging = stage_tables(spark, tables_dir, new_staging(spark, "referential-orphans"), needed)
    frames = []
    for source, column, target in RELATIONS:
        refs = staging.table(source).where(F.col(column).isNotNull()).groupBy(
            F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("n"))
        ids = staging.table(target).select(F.col(BY_TABLE[target].key).alias("id"), F.lit(True).alias("known"))
        joined = refs.join(ids, "id", "left")
        orphan = F.col("known").isNull()
        frames.append(joined.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("ref_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_ids"),
        ).select(F.lit(f"{source}.{column}").alias("relation"), "ref_rows", "orphan_rows", "orphan_ids"))
    return _union_all(frames)


def duplicate_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated ids, versioned ids and exact repeats per landed feed."""
    frames = []
    for spec in ENTITIES:
        cleaned = clean(_raw(spark, tables_dir, spec), spec).select(*spec.columns)
        contents = cleaned.groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("n"))
        per_id = contents.groupBy(spec.key).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"),
                                                F.sum(F.col("n") - 1).alias("repeats"))
        has_id = F.col(spec.key).isNotNull()
        frames.append(per_id.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(~has_id, F.col("rows"))), F.lit(0)).alias("null_id_rows"),
            F.count_if(has_id).alias("ids"),
            F.count_if(has_id & (F.col("rows") >= 2)).alias("repeated_ids"),
            F.count_if(has_id & (F.col("versions") >= 2)).alias("versioned_ids"),
            F.coalesce(F.sum("repeats"), F.lit(0)).alias("exact_repeat_rows"),
        ).select(F.lit(spec.table).alias("table"), "*"))
    return _union_all(frames)


def _feeds(spark: SparkSession, tables_dir: str) -> list[tuple[str, DataFrame, tuple[str, ...]]]:
    feeds = [(s.table, _raw(spark, tables_dir, s), s.raw_columns) for s in ENTITIES]
    feeds.append(("alerts", read_table(spark, tables_dir, "alerts"), ALERT_COLUMNS))
    return feeds


def null_marker_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, null-marker and blank values of every business column of every feed."""
    frames = []
    for table, df, columns in _feeds(spark, tables_dir):
        rows = [F.struct(
            F.lit(c).alias("column"),
            F.count_if(F.col(c).isNull()).alias("null_rows"),
            F.count_if(X.is_null_marker(c)).alias("marker_rows"),
            F.count_if(~X.is_null_marker(c) & X.is_blank(c)).alias("blank_rows"),
        ) for c in columns]
        frames.append(_per_column(table, df, rows))
    return _union_all(frames)


def column_length_profile(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """UTF-8 byte lengths of every landed text column: exact maximum, estimated median and 99th percentile."""
    frames = []
    for table, df, columns in _feeds(spark, tables_dir):
        rows = []
        for c in columns:
            n = X.utf8_bytes(c)
            q = F.percentile_approx(n, [0.5, 0.99], accuracy)
            rows.append(F.struct(
                F.lit(c).alias("column"),
                F.count(F.col(c)).alias("values"),
                F.max(n).cast("int").alias("max_bytes"),
                q[0].cast("int").alias("p50_bytes"),
                q[1].cast("int").alias("p99_bytes"),
            ))
        frames.append(_per_column(table, df, rows))
    return _union_all(frames)


def date_parse_fallbacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present date and time values that no accepted layout reads."""
    frames = []
    for table, column in TEMPORAL_COLUMNS:
        df = read_table(spark, tables_dir, "raw_" + table)
        parsed = T.parse_date(column) if column == "dob" else T.parse_timestamp_or_null(column)
        present = T.is_present_text(column)
        frames.append(df.agg(
            F.count_if(present).alias("present_rows"),
            F.count_if(present & parsed.isNull()).alias("failed_rows"),
        ).select(F.lit(table).alias("table"), F.lit(column).alias("column"), "present_rows", "failed_rows"))
    return _union_all(frames)


def name_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many raw spellings, rows and merchants collapse into each cleaned merchant name."""
    df = read_table(spark, tables_dir, "raw_merchants").select(
        F.col("name").alias("raw_name"), X.standardize_name("name").alias("name"),
        X.standardize_code("merchant_id").alias("merchant_id"))
    return df.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count_distinct("raw_name").alias("spellings"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("merchant_id").alias("merchants"),
    )


def feed_key_cardinality(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and estimated distinct cleaned ids (HyperLogLog++) per landed feed."""
    frames = []
    for spec in ENTITIES:
        frames.append(_raw(spark, tables_dir, spec).agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct(X.standardize_code(spec.key), rsd).alias("approx_ids"),
        ).select(F.lit(spec.table).alias("table"), "rows", "approx_ids"))
    return _union_all(frames)


def hot_keys(spark: SparkSession, tables_dir: str, share: float = HOT_SHARE) -> DataFrame:
    """Reference ids holding at least ``share`` of their feed's rows.

    Counts per id combine map-side, so a dominant id costs one partial count
    per task. The per-feed totals are one row per profiled column and are
    broadcast to the counts.
    """
    counts, totals = [], []
    for table, column in HOT_KEY_COLUMNS:
        df = read_table(spark, tables_dir, "raw_" + table)
        name = f"{table}.{column}"
        ids = df.select(X.standardize_code(column).alias("id")).where(F.col("id").isNotNull())
        counts.append(ids.groupBy("id").agg(F.count(F.lit(1)).alias("est_rows"))
                      .select(F.lit(name).alias("column"), "id", "est_rows"))
        totals.append(df.agg(F.count(F.lit(1)).alias("table_rows")).select(F.lit(name).alias("column"), "table_rows"))
    joined = _union_all(counts).join(F.broadcast(_union_all(totals)), "column")
    return joined.where(F.col("est_rows") >= F.col("table_rows") * F.lit(share)).select(
        "column", "id", "est_rows", (F.col("est_rows") / F.col("table_rows")).alias("share"))


def transaction_amount_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of staged transaction amounts per currency."""
    from .entities import TRANSACTIONS

    staged = stage(read_table(spark, tables_dir, "raw_transactions"), TRANSACTIONS)
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return staged.where(F.col("amount").isNotNull()).groupBy("currency").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "currency", "rows",
        F.col("q")[0].cast("decimal(10,2)").alias("p50"),
        F.col("q")[1].cast("decimal(10,2)").alias("p90"),
        F.col("q")[2].cast("decimal(10,2)").alias("p99"),
    )


def feed_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file load in the landed tables with its rows and highest row number."""
    frames = []
    for spec in ENTITIES:
        frames.append(_raw(spark, tables_dir, spec).groupBy("source_file", "ingest_ts").agg(
            F.count(F.lit(1)).alias("rows"), F.max("rownum_in_file").alias("max_rownum"),
        ).select(F.lit(spec.table).alias("feed"), "source_file", "ingest_ts", "rows", "max_rownum"))
    return _union_all(frames)


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files landed more than once."""
    frames = []
    for spec in ENTITIES:
        frames.append(_raw(spark, tables_dir, spec).groupBy("source_file").agg(
            F.count_distinct("ingest_ts").alias("loads"),
            F.count(F.lit(1)).alias("rows"),
            F.min("ingest_ts").alias("first_ingest_ts"),
            F.max("ingest_ts").alias("last_ingest_ts"),
        ).where(F.col("loads") > 1).select(F.lit(spec.table).alias("feed"), "source_file", "loads", "rows",
                                           "first_ingest_ts", "last_ingest_ts"))
    return _union_all(frames)
