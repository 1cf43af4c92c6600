"""Lenient text-to-value parsing, written as native Column expressions.

ANSI mode makes a plain ``cast`` throw on bad text, and Spark's own casts are more lenient
than the landing rules (they trim spaces and accept ``1.``, ``1e5`` or ``NaN``). So every
parser first checks the exact shape with one regular expression and only then uses a
``try_*`` conversion; anything else is null and the line is kept.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starforge.config import NULL_TOKENS

# A plain decimal numeral: optional sign, digits, optionally a point and more digits.
DECIMAL_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A whole number, where a zero fraction (17001.0) still counts as whole.
WHOLE_NUMERAL = r"^([+-]?[0-9]+)(\.0+)?\z"
# Accepted invoice-time layouts: M/d/yyyy H:mm, M/d/yyyy H:mm:ss (one- or two-digit parts
# besides the year) and yyyy-MM-dd HH:mm:ss.
US_TIMESTAMP = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?\z"
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TIMESTAMP_SHAPE = "(" + US_TIMESTAMP + ")|(" + ISO_TIMESTAMP + ")"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """The text itself, or null when it equals one of the null tokens."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def is_null_or_token(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """True where the text is null or a null token (never null itself)."""
    c = _col(c)
    return c.isNull() | c.isin(*tokens)


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Plain decimal numeral to ``decimal(precision, scale)``.

    Extra places round half-up; values out of range and non-numerals are null.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_NUMERAL), c.try_cast(DecimalType(precision, scale)))


def parse_whole_number(c: Column | str) -> Column:
    """Whole-number text (a zero fraction allowed) to ``bigint``; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMERAL), F.regexp_extract(c, WHOLE_NUMERAL, 1).try_cast("bigint"))


def parse_wallclock(c: Column | str) -> Column:
    """Invoice-time text to ``timestamp_ntz``: the wall-clock time, with no zone involved.

    One shape check, one rewrite of the US layout into year-month-day order and one
    ``try_cast``, which validates the calendar: impossible dates or times (month 0,
    February 30, hour 25, minute 61, second 60) are null.
    """
    c = _col(c)
    year_first = F.regexp_replace(c, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ", "$3-$1-$2 ")
    return F.when(c.rlike(TIMESTAMP_SHAPE), year_first.try_cast("timestamp_ntz"))


def wallclock_to_timestamp(c: Column | str) -> Column:
    """Show a wall-clock ``timestamp_ntz`` as ``timestamp`` in the session time zone."""
    return _col(c).cast("timestamp")
