"""Column expressions for change-feed messages: text, JSON and value encodings.

Messages follow the flat shape of a log-based change connector whose records
are unwrapped to the new row plus ``__op``, ``__table``, ``__source_ts_ms``
and ``__deleted``, serialised as JSON without a schema wrapper.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

# The captured tables, their topic prefix and the topic naming rule
# ``<prefix>.<TABLE>``.
TOPIC_PREFIX = "orcl.APPUSER"
CAPTURED_TABLES = (
    "CUSTOMERS", "ACCOUNTS", "TRANSACTIONS", "BRANCHES", "MERCHANTS",
    "DEVICES", "GEOS", "LOGINS", "SANCTIONS", "ALERTS",
)

# Spark's JSON readers stop after the first complete value and ignore what
# follows. To accept only text that is exactly one JSON value, the text is
# parsed as the first element of a two-element array whose second element is
# this marker: any trailing text breaks the array syntax or its length.
_END_MARK = "\\u0000end-of-value"
_END_VALUE = "\u0000end-of-value"
_JSON_SPACE = " \t\n\r"


def topic_of(table: str) -> str:
    return f"{TOPIC_PREFIX}.{table}"


def utf8_text(b: Column | str) -> Column:
    """Bytes as UTF-8 text, invalid byte sequences dropped; null stays null."""
    b = col_of(b)
    s = b.cast("string")
    return (F.when(b.isNull(), F.lit(None).cast("string"))
            .when(F.is_valid_utf8(s), s)
            .otherwise(F.regexp_replace(F.make_valid_utf8(s), "\ufffd", "")))


def is_valid_utf8_bytes(b: Column | str) -> Column:
    b = col_of(b)
    return b.isNotNull() & F.is_valid_utf8(b.cast("string"))


def parse_object(text: Column | str) -> Column:
    """The text as a ``variant`` if it is exactly one JSON object, else null."""
    text = col_of(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"' + _END_MARK + '"]')))
    exact = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_VALUE)) & \
        F.try_variant_get(wrapped, "$[2]", "string").isNull()
    is_object = F.ltrim(text, F.lit(_JSON_SPACE)).startswith("{")
    return F.when(exact & is_object, F.try_variant_get(wrapped, "$[0]", "variant"))


def field(obj: Column, name: str, dtype: str = "string") -> Column:
    """A top-level field of a parsed object (case-sensitive); absent or JSON null gives null."""
    return F.try_variant_get(obj, f"$['{name}']", dtype)


def canonical_json(obj: Column) -> Column:
    """JSON text of a parsed value with object keys sorted, for comparing keys as values."""
    return F.to_json(obj)


def base64_decimal(c: Column | str, scale: int) -> Column:
    """Decode base64 of a big-endian two's-complement unscaled integer, as ``decimal(38, scale)``.

    Up to 16 bytes are read, in two halves of 64 bits. Null for text that is no
    such integer and for values of more than 38 digits (see ``decimal_overflows``).
    """
    raw = F.try_to_binary(col_of(c), F.lit("base64"))
    digits = F.hex(raw)
    negative = F.conv(F.substring(digits, 1, 1), 16, 10).cast("int") >= 8
    padded = F.lpad(digits, 32, F.when(negative, F.lit("F")).otherwise(F.lit("0")))
    high = F.conv(F.substring(padded, 1, 16), 16, -10).cast("decimal(20,0)")
    low = F.conv(F.substring(padded, 17, 16), 16, 10).cast("decimal(20,0)")
    unscaled = F.try_add(F.try_multiply(high, F.lit(Decimal(2**64))), low)
    value = F.try_multiply(unscaled, F.lit(Decimal(1).scaleb(-scale))).try_cast(f"decimal(38,{scale})")
    return F.when(F.octet_length(raw).between(1, 16), value)


def decimal_overflows(c: Column | str, scale: int) -> Column:
    """Base64 of an integer that ``base64_decimal`` cannot hold."""
    raw = F.try_to_binary(col_of(c), F.lit("base64"))
    return F.coalesce((F.octet_length(raw) >= 1) & base64_decimal(c, scale).isNull(), F.lit(False))


#: Epoch milliseconds of the years 1 to 9999.
_FIRST_MS, _LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def epoch_millis_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds as UTC wall time (``timestamp_ntz``), independent of the session zone; null outside the years 1 to 9999."""
    known = F.when(col_of(ms).between(_FIRST_MS, _LAST_MS), col_of(ms))
    return F.timestamp_add("MILLISECOND", known, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def flat_value_json(columns: list[tuple[str, Column]], op: Column | str, table: str,
                    source_ts_ms: Column, deleted: Column | str) -> Column:
    """Unwrapped change value: the row's columns (names upper-cased), then the change fields."""
    op = F.lit(op) if isinstance(op, str) else op
    deleted = F.lit(deleted) if isinstance(deleted, str) else deleted
    body = [c.alias(name.upper()) for name, c in columns]
    body += [op.alias("__op"), F.lit(table).alias("__table"), source_ts_ms.alias("__source_ts_ms"),
             deleted.alias("__deleted")]
    return F.to_json(F.struct(*body), {"ignoreNullFields": "false"})


def key_json(key: str, value: Column) -> Column:
    """Change key: a JSON object of the primary-key column, name upper-cased."""
    return F.to_json(F.struct(value.alias(key.upper())), {"ignoreNullFields": "false"})
