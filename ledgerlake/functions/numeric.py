"""Read numbers from landed text exactly, without going through floating point.

Text is gated by a regular expression and then cast straight to a decimal,
which Spark rounds half away from zero. Going through ``double`` would accept
``inf``, ``NaN`` and ``12d`` and would round binary values (2.675 -> 2.67).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, is_missing, strip

# Optional sign, digits with an optional point and fraction (or a bare
# fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def is_number_text(c: Column | str) -> Column:
    """The stripped text is a plain decimal number."""
    return strip(col_of(c)).rlike(NUMBER_PATTERN)


def to_decimal(c: Column | str, scale: int) -> Column:
    """The number rounded to ``scale`` places, as ``decimal(38, scale)``.

    Null for missing, unreadable or out-of-range text.
    """
    c = col_of(c)
    s = strip(c)
    value = F.when(s.rlike(NUMBER_PATTERN), s.try_cast(f"decimal(38,{scale})"))
    return F.when(is_missing(c), F.lit(None).cast(f"decimal(38,{scale})")).otherwise(value)


def unreadable_number(c: Column | str) -> Column:
    """Present text that is not a plain decimal number."""
    c = col_of(c)
    return ~is_missing(c) & ~strip(c).rlike(NUMBER_PATTERN)


def number_overflows(c: Column | str, scale: int = 2) -> Column:
    """A number too large to hold in ``decimal(38, scale)``."""
    c = col_of(c)
    s = strip(c)
    return ~is_missing(c) & s.rlike(NUMBER_PATTERN) & s.try_cast(f"decimal(38,{scale})").isNull()


def to_integer(c: Column | str) -> Column:
    """Sign and ASCII digits only, within the ``int`` range; otherwise null."""
    c = col_of(c)
    s = strip(c)
    return F.when(~is_missing(c) & s.rlike(INTEGER_PATTERN), s.try_cast("int"))


def bad_integer(c: Column | str) -> Column:
    """Present text that ``to_integer`` cannot read."""
    return ~is_missing(c) & to_integer(c).isNull()


def to_whole_number(c: Column | str) -> Column:
    """A decimal number that has no fraction, as ``int``; otherwise null.

    ``'5411.0'`` and ``' 5411'`` read as 5411; ``'54.5'`` does not.
    """
    c = col_of(c)
    s = strip(c)
    exact = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("decimal(38,18)"))
    whole = exact == F.round(exact, 0)
    as_int = F.when(whole & (F.abs(exact) <= 2147483647), exact.try_cast("int"))
    return F.when(is_missing(c), F.lit(None).cast("int")).otherwise(as_int)


def bad_whole_number(c: Column | str) -> Column:
    return ~is_missing(c) & to_whole_number(c).isNull()


def integer_digits(c: Column | str) -> Column:
    """Number of digits in the integer part of a number (0 has one digit)."""
    c = col_of(c)
    # As a decimal, since the least integer has no absolute value of its own type.
    return F.length(F.floor(F.abs(c.cast("decimal(38,6)"))).cast("string"))
