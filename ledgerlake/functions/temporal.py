"""Parse dates and times written in many layouts.

Each accepted layout is a regular expression plus the role of each capture
group. No text fits two of them, so all are matched at once: one replacement
lays the groups out by role, whatever the layout, and the time is made from
those parts once. ``try_make_timestamp_ntz`` rejects impossible dates such as
2025-02-30. Everything is built from native expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, is_null_marker, strip

# English month names, in calendar order; a three-letter abbreviation is the
# first three letters of the name.
MONTHS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)

EPOCH = "1970-01-01 00:00:00"

_TIME = r"(?: (\d{1,2}):(\d{1,2})(?::(\d{1,2}))?)?"
_OFFSET = r"(Z|[+-]\d{2}(?::?\d{2})?)"
# Parts of a time. "first" and "second" are month and day, or day and month if the first is no month.
ROLES = ("year", "month", "day", "first", "second", "name", "hour", "minute", "second_of", "offset")
# Stands between the parts; no character, so no text has it.
_BETWEEN = "\uffff"
# The commonest layout in full, which a plain cast reads much faster and in the same way.
_FULL_ISO = r"^(?!0000)\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}\z"


@dataclass(frozen=True)
class Layout:
    """One accepted way of writing a date or time."""

    pattern: str
    roles: tuple[str, ...]


def layouts(with_fraction: bool) -> tuple[Layout, ...]:
    """The accepted layouts; ``with_fraction`` allows fractions of a second in the first."""
    fraction = r"(?:\.\d*)?" if with_fraction else ""
    iso_time = r"(?:[T ](\d{1,2}):(\d{1,2})(?::(\d{1,2})" + fraction + r")?" + _OFFSET + r"?)?"
    time = ("hour", "minute", "second_of")
    return (
        Layout(r"(\d{4})-(\d{1,2})-(\d{1,2})" + iso_time, ("year", "month", "day", *time, "offset")),
        Layout(r"(\d{4})/(\d{1,2})/(\d{1,2})" + _TIME, ("year", "month", "day", *time)),
        Layout(r"(\d{1,2})/(\d{1,2})/(\d{4})" + _TIME, ("first", "second", "year", *time)),
        Layout(r"(\d{1,2})-(\d{1,2})-(\d{4})" + _TIME, ("first", "second", "year", *time)),
        Layout(r"(\d{1,2})-([A-Za-z]{3})-(\d{4})" + _TIME, ("day", "name", "year", *time)),
        Layout(r"([A-Za-z]+) (\d{1,2}), (\d{4})", ("name", "day", "year")),
        Layout(r"(\d{4})(\d{2})(\d{2})", ("year", "month", "day")),
    )


def _parts(s: Column, with_fraction: bool) -> Column:
    """The text's parts in the order of ``ROLES``, absent ones empty; a single one if no layout fits."""
    known = layouts(with_fraction)
    roles = [role for layout in known for role in layout.roles]
    groups = ["".join(f"${{g{i}}}" for i, r in enumerate(roles) if r == role) for role in ROLES]
    return F.split(F.regexp_replace(s, _numbered("^(?:" + "|".join(layout.pattern for layout in known) + ")$"), _BETWEEN.join(groups)), _BETWEEN)


def _numbered(pattern: str) -> str:
    """The pattern with its plain groups named g0, g1 and so on."""
    pieces = pattern.replace("(?", "\0").split("(")
    return (pieces[0] + "".join(f"(?<g{i}>{piece}" for i, piece in enumerate(pieces[1:]))).replace("\0", "(?")


def _month_number(name: Column) -> Column:
    names = [m[:3] for m in MONTHS] + list(MONTHS)
    place = F.array_position(F.array(*map(F.lit, names)), F.lower(name))
    return F.when(place > 0, (place - 1) % 12 + 1).cast("int")


def _offset_minutes(text: Column) -> Column:
    """Minutes east of UTC for ``Z``, ``+05``, ``-0530`` or ``+05:30``."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    hours = F.substring(digits, 1, 2).cast("int")
    minutes = F.coalesce(F.nullif(F.substring(digits, 3, 2), F.lit("")).cast("int"), F.lit(0))
    sign = F.when(F.substring(text, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    return F.when(text == "Z", F.lit(0)).otherwise(sign * (hours * 60 + minutes))


def _made(parts: Column, apply_offset: bool) -> Column:
    """The time that the parts give; null for an impossible one."""
    text = {role: parts[i] for i, role in enumerate(ROLES)}
    number = lambda role: text[role].try_cast("int")
    part = lambda role: F.coalesce(number(role), F.lit(0))
    month_first = number("first") <= 12
    month = (F.when(text["month"] != "", number("month")).when(text["name"] != "", _month_number(text["name"]))
             .when(month_first, number("first")).otherwise(number("second")))
    day = F.when(text["day"] != "", number("day")).when(month_first, number("second")).otherwise(number("first"))
    stamp = F.call_function("try_make_timestamp_ntz", number("year"), month, day, part("hour"), part("minute"), part("second_of"))
    if apply_offset:
        stamp = F.when(text["offset"] == "", stamp).otherwise(F.timestamp_add("MINUTE", -_offset_minutes(text["offset"]), stamp))
    return F.when((F.size(parts) == len(ROLES)) & (number("year") >= 1) & (part("second_of") < 60), stamp)


def _parse(c: Column | str, with_fraction: bool, apply_offset: bool) -> Column:
    c = col_of(c)
    # Inside a lambda the parts are taken from the text only once.
    parsed = F.transform(F.array(_parts(strip(c), with_fraction)), lambda parts: _made(parts, apply_offset))[0]
    return F.when(c.rlike(_FULL_ISO), c.try_cast("timestamp_ntz")).when(~c.isNull() & ~is_null_marker(c), parsed)


def parse_date(c: Column | str) -> Column:
    """A ``date`` from mixed layouts; null when missing or unreadable.

    A time of day must be valid when written; an offset is ignored so the
    written day is kept.
    """
    return _parse(c, with_fraction=False, apply_offset=False).cast("date")


def parse_timestamp_or_null(c: Column | str) -> Column:
    """A ``timestamp_ntz`` in whole seconds, UTC when an offset is written.

    Fractions of a second are truncated. Null when missing or unreadable.
    """
    return _parse(c, with_fraction=True, apply_offset=True)


def parse_timestamp(c: Column | str) -> Column:
    """As ``parse_timestamp_or_null`` but missing or unreadable text gives the epoch."""
    return F.coalesce(parse_timestamp_or_null(c), F.lit(EPOCH).cast("timestamp_ntz"))


def is_present_text(c: Column | str) -> Column:
    """Not null, not a null marker and not blank."""
    c = col_of(c)
    return c.isNotNull() & ~is_null_marker(c) & (F.length(strip(c)) > 0)
