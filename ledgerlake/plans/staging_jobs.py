"""Conform-and-upsert jobs over the landed feeds, with their I/O.

Each job reads the landed ``raw_*`` tables of a folder, conforms them with
``plans.stage`` and publishes, per entity, into a ``TableStore``:

* ``<table>_outcomes`` - one write per run, partitioned by outcome; its
  ``outcome=rejected`` partition is the quarantine of rejected inputs with
  their rule names,
* ``<table>`` - the typed table, created empty if absent and then upserted.

Tables are published one by one (customers before accounts). Every write is
a new committed version, so a run stopped between tables and started again
ends with the same tables, and a second run over the same input changes
nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.merge import upsert
from ..sources.tables import TableStore, new_run_folder, read_table
from .entities import ARRIVAL, BY_TABLE, ENTITIES, EntitySpec
from .stage import PUBLISHED, REJECTED, published_rows, stage_outcomes


class RejectsFound(RuntimeError):
    """Raised before any write when a run is asked to fail on rejects."""


@dataclass
class Staging:
    """A store of staged tables plus the helpers to run and read them."""

    spark: SparkSession
    store: TableStore

    def outcomes(self, table: str) -> DataFrame:
        return self.store.read(f"{table}_outcomes")

    def table(self, table: str) -> DataFrame:
        return self.store.read(table)

    def rejects(self, table: str) -> DataFrame:
        out = self.outcomes(table)
        return out.where(F.col("outcome") == REJECTED)


def table_schema(spark: SparkSession, spec: EntitySpec) -> StructType:
    return StructType.fromDDL(", ".join(f"{f.name} {f.dtype}" for f in spec.fields))


def _known_tables(staging: Staging, spec: EntitySpec) -> dict[str, DataFrame]:
    return {table: staging.table(table) for _, table in spec.references}


def publish(staging: Staging, spec: EntitySpec, raw: DataFrame) -> DataFrame:
    """Conform one feed, write its outcomes, then upsert the typed table."""
    store = staging.store
    outcomes = stage_outcomes(raw, spec, _known_tables(staging, spec))
    store.write(f"{spec.table}_outcomes", outcomes, partition_by=("outcome",))
    source = published_rows(staging.outcomes(spec.table), spec)
    # An absent table is created by its first version; an existing one is kept and upserted.
    merged = upsert(store.read(spec.table), source, spec.key)
    store.write(spec.table, merged)
    return staging.table(spec.table)


def check_no_rejects(spark: SparkSession, raws: dict[str, DataFrame], specs: tuple[EntitySpec, ...]) -> None:
    """Raise ``RejectsFound`` if any feed has a reject; writes nothing."""
    known: dict[str, DataFrame] = {}
    counts = []
    for spec in specs:
        outcomes = stage_outcomes(raws[spec.table], spec, known)
        known[spec.table] = published_rows(outcomes, spec)
        counts.append(outcomes.where(F.col("outcome") == REJECTED)
                      .agg(F.lit(spec.table).alias("table"), F.count(F.lit(1)).alias("rejects")))
    total = counts[0]
    for more in counts[1:]:
        total = total.unionByName(more)
    bad = [r for r in total.collect() if r["rejects"] > 0]
    if bad:
        raise RejectsFound(", ".join(f"{r['table']}: {r['rejects']} rejects" for r in bad))


def stage_tables(spark: SparkSession, tables_dir: str, staging: Staging,
                 specs: tuple[EntitySpec, ...] = ENTITIES, fail_on_rejects: bool = False,
                 landed_before: str | None = None) -> Staging:
    """Run the conform job for each spec, in order, into ``staging``.

    ``landed_before`` (``'yyyy-MM-dd HH:mm:ss'``) restricts every feed to the
    loads that ran before that time, giving the tables as they were then.
    """
    raws = {s.table: read_table(spark, tables_dir, s.raw_table) for s in specs}
    if landed_before is not None:
        cutoff = F.lit(landed_before).cast("timestamp_ntz")
        raws = {t: df.where(F.col("ingest_ts") < cutoff) for t, df in raws.items()}
    if fail_on_rejects:
        check_no_rejects(spark, raws, specs)
    for spec in specs:
        publish(staging, spec, raws[spec.table])
    return staging


def new_staging(spark: SparkSession, job: str) -> Staging:
    return Staging(spark, TableStore(spark, new_run_folder(spark, job)))


def _needed(table: str) -> tuple[EntitySpec, ...]:
    spec = BY_TABLE[table]
    return tuple(BY_TABLE[t] for _, t in spec.references) + (spec,)


def staged_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Stage one entity (and the tables it references) and return its typed table."""
    staging = stage_tables(spark, tables_dir, new_staging(spark, f"stage-{table}"), _needed(table))
    return staging.table(table)


def stage_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current clean record per customer, merging versions by first non-null value per column."""
    return staged_table(spark, tables_dir, "customers")


def stage_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current clean record per account; last valid version wins; orphans of unknown customers rejected."""
    return staged_table(spark, tables_dir, "accounts")


def stage_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current clean record per merchant; last valid version wins."""
    return staged_table(spark, tables_dir, "merchants")


def stage_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current clean record per branch; last valid version wins."""
    return staged_table(spark, tables_dir, "branches")


def stage_geos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean record per geo; the first landed row per id is kept."""
    return staged_table(spark, tables_dir, "geos")


def stage_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current clean record per transaction; exact repeats removed, then last valid version wins."""
    return staged_table(spark, tables_dir, "transactions")


def stage_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current clean record per login; exact repeats removed, then last valid version wins."""
    return staged_table(spark, tables_dir, "logins")


def stage_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current clean record per device; exact repeats removed, then last valid version wins."""
    return staged_table(spark, tables_dir, "devices")


def stage_sanctions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current clean record per sanction-list entry; exact repeats removed, then last valid version wins."""
    return staged_table(spark, tables_dir, "sanctions")


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for more in frames[1:]:
        out = out.unionByName(more)
    return out


def stage_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all nine conform jobs; one row per typed table with its rows and rejects."""
    staging = stage_tables(spark, tables_dir, new_staging(spark, "stage-all"))
    return all_counts(staging)


def all_counts(staging: Staging) -> DataFrame:
    """Rows of each typed table and rejects of its latest run (global counts, so empty tables show 0)."""
    frames = []
    for spec in ENTITIES:
        name = F.lit(spec.table).alias("table")
        none = F.lit(None).cast("bigint")
        frames.append(staging.table(spec.table).agg(F.count(F.lit(1)).alias("n"))
                      .select(name, F.col("n").alias("rows"), none.alias("rejects")))
        frames.append(staging.rejects(spec.table).agg(F.count(F.lit(1)).alias("n"))
                      .select(name, none.alias("rows"), F.col("n").alias("rejects")))
    return _union_all(frames).groupBy("table").agg(
        F.max("rows").alias("rows"), F.max("rejects").alias("rejects"))


def rejects_of(staging: Staging) -> DataFrame:
    frames = []
    for spec in ENTITIES:
        frames.append(staging.rejects(spec.table).select(
            F.lit(spec.table).alias("table"),
            F.col(spec.key).cast("string").alias("id"),
            *ARRIVAL,
            "rules",
        ))
    return _union_all(frames)


def stage_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every input the nine conform jobs reject, with all the rules it breaks."""
    return rejects_of(stage_tables(spark, tables_dir, new_staging(spark, "stage-rejects")))


def accounting_of(staging: Staging) -> DataFrame:
    frames = [staging.outcomes(spec.table).select("table", "outcome", "rows", "dropped", "superseded")
              for spec in ENTITIES]
    out = _union_all(frames)
    return out.groupBy("table").agg(
        F.sum(F.col("rows") + F.col("dropped") + F.col("superseded")).alias("input_rows"),
        F.sum("dropped").alias("dropped_rows"),
        F.sum(F.when(F.col("outcome") == REJECTED, F.col("rows")).otherwise(0)).alias("rejected_rows"),
        F.sum("superseded").alias("superseded_rows"),
        F.count_if(F.col("outcome") == PUBLISHED).alias("output_rows"),
    ).select("table", "input_rows", "dropped_rows", "rejected_rows", "superseded_rows", "output_rows")


def stage_row_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed row counted once as dropped, rejected, superseded or published."""
    return accounting_of(stage_tables(spark, tables_dir, new_staging(spark, "stage-accounting")))
