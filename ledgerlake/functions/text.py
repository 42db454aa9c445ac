"""Column expressions that clean free text, ids and codes.

Every function maps a string ``Column`` to a ``Column`` built only from
Spark's native expressions, so cleaning stays inside whole-stage codegen
(the title-case lambda is interpreted but never leaves the JVM).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the landing files use to mean "no value". Matched exactly and
# case-sensitively on the text as landed (before stripping). These are the
# tokens that pandas' CSV reader treats as missing by default.
NULL_MARKERS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN",
    "-nan", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND",
    "1.#QNAN", "-1.#QNAN",
)

# The white-space characters of Python's ``str.isspace()`` / ``str.strip()``:
# ASCII tab to carriage return, the four separators U+001C..U+001F, space,
# NEL, no-break space and the Unicode space separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Regex character class equal to WHITESPACE (Java syntax).
WHITESPACE_CLASS = r"[\s\x1c-\x1f\x85\p{Z}]"

_LETTERS_OR_NOT = r"\p{L}+|\P{L}+"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_marker(c: Column | str) -> Column:
    """True where the value is exactly one of NULL_MARKERS."""
    return col_of(c).isin(list(NULL_MARKERS))


def is_missing(c: Column | str) -> Column:
    """True where the value is null or a null marker."""
    c = col_of(c)
    return c.isNull() | is_null_marker(c)


def is_blank(c: Column | str) -> Column:
    """Non-empty text made only of white space."""
    c = col_of(c)
    return (F.length(c) > 0) & (F.length(strip(c)) == 0)


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode included)."""
    return F.trim(col_of(c), F.lit(WHITESPACE))


def present(c: Column | str) -> Column:
    """The stripped text, or null for null, a null marker or blank text."""
    c = col_of(c)
    s = strip(c)
    return F.when(is_missing(c) | (F.length(s) == 0), F.lit(None).cast("string")).otherwise(s)


def as_written(c: Column | str) -> Column:
    """Text kept as landed, except that null markers become null."""
    c = col_of(c)
    return F.when(is_null_marker(c), F.lit(None).cast("string")).otherwise(c)


def standardize_code(c: Column | str) -> Column:
    """Ids and status codes: strip, then full Unicode upper case."""
    return F.upper(present(c))


def standardize_email(c: Column | str) -> Column:
    """E-mail addresses: strip, then full Unicode lower case; no validation."""
    return F.lower(present(c))


def collapse_whitespace(c: Column | str) -> Column:
    """Strip and replace each run of white space by one ASCII space."""
    c = col_of(c)
    collapsed = F.trim(F.regexp_replace(c, WHITESPACE_CLASS + "+", " "))
    return F.when(is_missing(c) | (F.length(collapsed) == 0), F.lit(None).cast("string")).otherwise(collapsed)


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    Any non-letter starts a new word (``7-eleven`` -> ``7-Eleven``,
    ``joe's`` -> ``Joe'S``); non-letters are kept unchanged.
    """
    pieces = F.regexp_extract_all(col_of(c), F.lit(_LETTERS_OR_NOT), 0)
    cased = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p),
    )
    return F.array_join(cased, "")


def standardize_name(c: Column | str) -> Column:
    """Names and categories: collapse white space, then title case."""
    collapsed = collapse_whitespace(c)
    return F.when(collapsed.isNull(), F.lit(None).cast("string")).otherwise(title_case(collapsed))


def strip_title(c: Column | str) -> Column:
    """Strip only (inner white space kept), then title case."""
    s = present(c)
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(title_case(s))


def standardize_phone(c: Column | str) -> Column:
    """North-American numbers as ``+1`` and ten digits, otherwise null."""
    c = col_of(c)
    digits = F.regexp_replace(c, "[^0-9]", "")
    phone = (
        F.when(digits.rlike("^1[0-9]{10}$"), F.concat(F.lit("+"), digits))
        .when(F.length(digits) == 10, F.concat(F.lit("+1"), digits))
    )
    return F.when(is_missing(c), F.lit(None).cast("string")).otherwise(phone)


def utf8_bytes(c: Column | str) -> Column:
    """Length of the text in UTF-8 bytes."""
    return F.octet_length(col_of(c))
