"""The generic conform job: landed text rows in, one typed row per key out.

``stage_outcomes`` turns a landed feed into one DataFrame of *outcomes*:

* ``published`` - the resolved row of each accepted key,
* ``rejected`` - every input that breaks a rule, with the sorted rule names,
* ``dropped`` - the null-key rows that are set aside without a reject.

Every outcome row also says how many landed rows it stands for (``rows``,
``dropped``, ``superseded``), so the row accounting adds up exactly and is
derived from the data, not from side counters.

Plan shape per policy (all aggregations combine map-side before the shuffle,
so a key that holds a large share of the rows never lands whole in one task):

* keep-last: one aggregation on ``(key, reject group)``; accepted rows of a
  key share a group, each rejected row is its own group.
* dedupe-keep-last: a first aggregation on all business columns removes exact
  repeats, then the keep-last aggregation.
* keep-first: one aggregation on the key.
* merge-first-non-null: one aggregation on ``(key, reject group)`` taking
  each column's first non-null value in arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import integer_digits
from ..functions.text import utf8_bytes
from .entities import (
    ARRIVAL,
    BY_TABLE,
    DEDUPE_KEEP_LAST,
    KEEP_FIRST,
    KEEP_LAST,
    MERGE_FIRST_NON_NULL,
    EntitySpec,
)

PUBLISHED, REJECTED, DROPPED = "published", "rejected", "dropped"


def _flag(kind: str, name: str) -> str:
    return f"_{kind}_{name}"


def _wide_type(dtype: str) -> str:
    """Type that holds a cleaned value before its range is checked."""
    if dtype.startswith("decimal("):
        scale = dtype.rstrip(")").split(",")[1]
        return f"decimal(38,{scale})"
    return dtype


def clean(raw: DataFrame, spec: EntitySpec, within: tuple[str, ...] = ()) -> DataFrame:
    """One projection: lineage, every cleaned field, and the unreadable/overflow flags."""
    cols: list[Column] = [F.col(c) for c in within] + [F.col(c) for c in ARRIVAL]
    for f in spec.fields:
        text = F.col(f.name)
        cols.append(f.clean(text).cast(_wide_type(f.dtype)).alias(f.name))
        if f.bad is not None:
            cols.append(f.bad(text).alias(_flag("bad", f.name)))
        if f.overflow is not None:
            cols.append(f.overflow(text).alias(_flag("over", f.name)))
    return raw.select(*cols)


def flag_columns(spec: EntitySpec) -> list[str]:
    out = []
    for f in spec.fields:
        if f.bad is not None:
            out.append(_flag("bad", f.name))
        if f.overflow is not None:
            out.append(_flag("over", f.name))
    return out


def rule_checks(spec: EntitySpec, kinds: set[str]) -> list[Column]:
    """``when(condition, rule name)`` for each rule kind asked for.

    Kinds: ``null_key``, ``required``, ``bad``, ``range``, ``length``, ``orphan``.
    """
    checks: list[Column] = []
    for f in spec.fields:
        c = F.col(f.name)
        if f.name == spec.key and "null_key" in kinds:
            checks.append(F.when(c.isNull(), F.lit("null_key")))
        if f.required and f.name != spec.key and "required" in kinds:
            checks.append(F.when(c.isNull(), F.lit(f"required_{f.name}")))
        if f.bad is not None and "bad" in kinds:
            checks.append(F.when(F.col(_flag("bad", f.name)), F.lit(f"bad_{f.name}")))
        if "range" in kinds:
            conds = []
            if f.overflow is not None:
                conds.append(F.col(_flag("over", f.name)))
            if f.max_abs is not None:
                conds.append(F.abs(c) >= F.lit(f.max_abs))
            if f.max_digits is not None:
                conds.append(integer_digits(c) > f.max_digits)
            if conds:
                cond = conds[0]
                for more in conds[1:]:
                    cond = cond | more
                checks.append(F.when(F.coalesce(cond, F.lit(False)), F.lit(f"out_of_range_{f.name}")))
        if f.max_bytes is not None and "length" in kinds:
            checks.append(F.when(utf8_bytes(c) > f.max_bytes, F.lit(f"too_long_{f.name}")))
    if "orphan" in kinds:
        for column, _ in spec.references:
            checks.append(F.when(F.col(column).isNotNull() & F.col(_flag("known", column)).isNull(),
                                 F.lit(f"orphan_{column}")))
    return checks


def rules_of(checks: list[Column]) -> Column:
    """Sorted names of the broken rules; empty when none is broken."""
    if not checks:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_compact(F.array(*checks)))


def _with_references(rows: DataFrame, spec: EntitySpec, known: dict[str, DataFrame]) -> DataFrame:
    """Mark each reference whose id exists in the referenced table.

    The referenced table is unique by id, so the left join never multiplies
    rows. Spark (with adaptive execution) broadcasts it only when its measured
    size is under the broadcast threshold; otherwise both sides shuffle on the id.
    If the table has a column ``known_since``, only rows that landed then or
    later can refer to the id.
    """
    for column, table in spec.references:
        ref, since = _flag("ref", column), _flag("since", column)
        ids = known[table]
        start = F.col("known_since") if "known_since" in ids.columns else F.lit(None).cast("timestamp_ntz")
        ids = ids.select(F.col(BY_TABLE[table].key).alias(ref), start.alias(since))
        early = F.coalesce(F.col(since) > F.col("ingest_ts"), F.lit(False))
        rows = (rows.join(ids, rows[column] == ids[ref], "left")
                .withColumn(_flag("known", column), F.when(F.col(ref).isNotNull() & ~early, F.lit(True))).drop(ref, since))
    return rows


def _outcome(spec: EntitySpec, outcome: str | Column, body: dict[str, Column],
             within: tuple[str, ...] = ()) -> list[Column]:
    """Columns of the common outcome layout, in order."""
    out = [F.col(c) for c in within] + [F.lit(spec.table).alias("table"),
           (F.lit(outcome) if isinstance(outcome, str) else outcome).alias("outcome")]
    for f in spec.fields:
        out.append(body.get(f.name, F.lit(None).cast(_wide_type(f.dtype))).alias(f.name))
    for c in ARRIVAL:
        out.append(body.get(c, F.lit(None).cast("timestamp_ntz" if c == "ingest_ts" else
                                              "string" if c == "source_file" else "bigint")).alias(c))
    out.append(body.get("rules", F.array().cast("array<string>")).alias("rules"))
    for c in ("rows", "dropped", "superseded"):
        out.append(body.get(c, F.lit(0)).cast("bigint").alias(c))
    return out


def _arrival() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL])


def _keep_last(rows: DataFrame, spec: EntitySpec, repeats: Column | None, within: tuple[str, ...] = ()) -> DataFrame:
    """Rejected rows stay single; among accepted rows of a key the last one wins."""
    payload = [*ARRIVAL, *(c for c in spec.columns if c != spec.key), "rules"]  # led by the order, which is so carried only once
    rejected = F.size("rules") > 0
    keyed = rows.withColumn("_group", F.when(rejected, _arrival())).withColumn(
        "_repeats", repeats if repeats is not None else F.lit(0).cast("bigint"))
    agg = keyed.groupBy(*within, spec.key, "_group").agg(
        F.max(F.struct(*payload, "_repeats")).alias("w"),
        F.count(F.lit(1)).alias("n"),
        F.sum("_repeats").alias("all_repeats"),
    )
    is_reject = F.col("_group").isNotNull()
    body = {spec.key: F.col(spec.key)} | {c: F.col("w." + c) for c in payload}
    body["rows"] = F.when(is_reject, F.col("n")).otherwise(F.lit(1))
    body["dropped"] = F.when(is_reject, F.col("w._repeats")).otherwise(F.col("all_repeats"))
    body["superseded"] = F.when(is_reject, F.lit(0)).otherwise(F.col("n") - 1)
    return agg.select(*_outcome(spec, F.when(is_reject, F.lit(REJECTED)).otherwise(F.lit(PUBLISHED)), body, within))


def _dedupe_then_keep_last(rows: DataFrame, spec: EntitySpec, within: tuple[str, ...] = ()) -> DataFrame:
    """Exact repeats (all cleaned business columns equal, nulls equal) keep their earliest row."""
    flags = flag_columns(spec)
    survivors = rows.groupBy(*within, *spec.columns).agg(
        F.min(F.struct(*ARRIVAL, *flags)).alias("_first"),
        F.count(F.lit(1)).alias("_n"),
    ).select(*within, *spec.columns, *[F.col("_first." + c).alias(c) for c in list(ARRIVAL) + flags],
             (F.col("_n") - 1).alias("_dup"))
    checked = survivors.withColumn("rules", rules_of(rule_checks(spec, {"null_key", "required", "bad", "range", "length"})))
    return _keep_last(checked, spec, F.col("_dup"), within)


def _keep_first(rows: DataFrame, spec: EntitySpec, within: tuple[str, ...] = ()) -> DataFrame:
    """Only the first landed row of a key counts; if it breaks a rule the key is absent."""
    payload = list(spec.columns) + list(ARRIVAL) + flag_columns(spec)
    agg = rows.groupBy(*within, spec.key).agg(
        F.min_by(F.struct(*payload), _arrival()).alias("w"),
        F.count(F.lit(1)).alias("n"),
    )
    first = agg.select(*within, *[F.col("w." + c).alias(c) for c in payload], "n")
    first = first.withColumn("rules", rules_of(rule_checks(spec, {"required", "bad", "range", "length"})))
    null_key = F.col(spec.key).isNull()
    bad = F.size("rules") > 0
    body = {c: F.col(c) for c in list(spec.columns) + list(ARRIVAL) + ["rules"]}
    body["rows"] = F.when(null_key, F.lit(0)).otherwise(F.lit(1))
    body["dropped"] = F.when(null_key, F.col("n")).otherwise(F.col("n") - 1)
    outcome = F.when(null_key, F.lit(DROPPED)).when(bad, F.lit(REJECTED)).otherwise(F.lit(PUBLISHED))
    return first.select(*_outcome(spec, outcome, body, within))


def _merge_first_non_null(rows: DataFrame, spec: EntitySpec, within: tuple[str, ...] = ()) -> DataFrame:
    """Rows with unreadable values are rejected one by one; the others of a key
    merge into one row taking each column's first non-null value in arrival
    order. The merged row is then checked against the length and digit limits."""
    row_rules = rules_of(rule_checks(spec, {"bad"}))
    key = F.col(spec.key)
    keyed = rows.withColumn("rules", row_rules).withColumn(
        "_group", F.when(key.isNotNull() & (F.size("rules") > 0), _arrival()))
    order = _arrival()
    merged = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c)
              for c in spec.columns if c != spec.key]
    flags = [F.max(F.col(f)).alias(f) for f in flag_columns(spec)]
    agg = keyed.groupBy(*within, spec.key, "_group").agg(
        *merged, *flags,
        F.first("rules").alias("_row_rules"),
        F.count(F.lit(1)).alias("n"),
    )
    resolved_rules = rules_of(rule_checks(spec, {"range", "length"}))
    is_row_reject = F.col("_group").isNotNull()
    null_key = F.col(spec.key).isNull()
    rules = F.when(is_row_reject, F.col("_row_rules")).otherwise(resolved_rules)
    staged = agg.withColumn("rules", rules)
    resolved_reject = ~is_row_reject & (F.size("rules") > 0)
    body = {c: F.col(c) for c in spec.columns}
    body["rules"] = F.col("rules")
    for c in ARRIVAL:
        body[c] = F.when(is_row_reject, F.col("_group." + c))
    body["rows"] = F.when(null_key, F.lit(0)).when(is_row_reject | resolved_reject, F.col("n")).otherwise(F.lit(1))
    body["dropped"] = F.when(null_key, F.col("n")).otherwise(F.lit(0))
    body["superseded"] = F.when(null_key | is_row_reject | resolved_reject, F.lit(0)).otherwise(F.col("n") - 1)
    outcome = (F.when(null_key, F.lit(DROPPED))
               .when(is_row_reject | resolved_reject, F.lit(REJECTED))
               .otherwise(F.lit(PUBLISHED)))
    return staged.select(*_outcome(spec, outcome, body, within))


def stage_outcomes(raw: DataFrame, spec: EntitySpec, known: dict[str, DataFrame] | None = None,
                   within: tuple[str, ...] = ()) -> DataFrame:
    """Outcomes of conforming one landed feed (see module docstring).

    ``within`` names extra columns of ``raw`` that split the feed into
    independent parts, each resolved on its own (for example one part per
    load); they are carried into the outcomes.
    """
    return outcomes_of(clean(raw, spec, within), spec, known, within)


def outcomes_of(rows: DataFrame, spec: EntitySpec, known: dict[str, DataFrame] | None = None,
                within: tuple[str, ...] = ()) -> DataFrame:
    """As ``stage_outcomes``, for rows that ``clean`` has cleaned."""
    if spec.policy == MERGE_FIRST_NON_NULL:
        return _merge_first_non_null(rows, spec, within)
    if spec.policy == KEEP_FIRST:
        return _keep_first(rows, spec, within)
    if spec.policy == DEDUPE_KEEP_LAST:
        return _dedupe_then_keep_last(rows, spec, within)
    if spec.policy == KEEP_LAST:
        if spec.references:
            rows = _with_references(rows, spec, known or {})
        kinds = {"null_key", "required", "bad", "range", "length", "orphan"}
        return _keep_last(rows.withColumn("rules", rules_of(rule_checks(spec, kinds))), spec, None, within)
    raise ValueError(f"unknown policy {spec.policy!r}")


def condensed(rows: DataFrame, spec: EntitySpec, known: dict[str, DataFrame] | None = None) -> DataFrame:
    """The fewest cleaned rows that still give the table's rows when later ones join them.

    That is one row for each key, or its distinct rows where exact repeats are removed first.
    """
    if spec.policy == DEDUPE_KEEP_LAST:
        first = rows.groupBy(*spec.columns).agg(F.min(F.struct(*ARRIVAL, *flag_columns(spec))).alias("_first"))
        return first.select(*spec.columns, "_first.*").select(*rows.columns)
    whole = F.struct(*(c for c in rows.columns if c != spec.key))
    if spec.policy == KEEP_FIRST:
        one = rows.groupBy(spec.key).agg(F.min_by(whole, _arrival()).alias("_one"))
    elif spec.policy == KEEP_LAST:
        kinds = {"null_key", "required", "bad", "range", "length", "orphan"}
        checked = _with_references(rows, spec, known or {}) if spec.references else rows
        one = checked.where(F.size(rules_of(rule_checks(spec, kinds))) == 0).groupBy(spec.key).agg(F.max_by(whole, _arrival()).alias("_one"))
    else:
        present = lambda c: F.min_by(F.col(c), F.when(F.col(c).isNotNull(), _arrival())).alias(c)
        readable = rows.where(F.size(rules_of(rule_checks(spec, {"bad"}))) == 0)
        return readable.groupBy(spec.key).agg(
            F.min(_arrival()).alias("_first"), *(present(c) for c in spec.columns if c != spec.key), *(F.max(c).alias(c) for c in flag_columns(spec))
        ).select("*", "_first.*").select(*rows.columns)
    return one.select(spec.key, "_one.*").select(*rows.columns)


def published_rows(outcomes: DataFrame, spec: EntitySpec, within: tuple[str, ...] = ()) -> DataFrame:
    """The resolved rows, in the typed table's columns and types."""
    return outcomes.where(F.col("outcome") == PUBLISHED).select(
        *within, *[F.col(f.name).cast(f.dtype).alias(f.name) for f in spec.fields])


def reject_rows(outcomes: DataFrame) -> DataFrame:
    """One row per rejected input: table, id, lineage and sorted rule names."""
    return outcomes.where(F.col("outcome") == REJECTED)


def stage(raw: DataFrame, spec: EntitySpec, known: dict[str, DataFrame] | None = None) -> DataFrame:
    """The typed, one-row-per-key result of conforming a landed feed (no I/O)."""
    return published_rows(stage_outcomes(raw, spec, known), spec)
