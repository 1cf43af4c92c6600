"""Calendar and clock expressions for the date and time-of-day dimensions.

All are built-in Spark functions, so they stay inside whole-stage code generation.
Date and clock parts are taken from the wall-clock ``timestamp_ntz`` so that they never
depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.config import DAY_PARTS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sale_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def clock_hour(ts: Column | str) -> Column:
    return F.hour(_col(ts))


def clock_minute(ts: Column | str) -> Column:
    """Minute of the hour; seconds are dropped."""
    return F.minute(_col(ts))


def calendar_columns(d: Column | str) -> dict[str, Column]:
    """Calendar attributes of a date, as the date dimension stores them.

    The week is the ISO-8601 week while the year stays the calendar year, so early-January
    days can carry week 52 or 53 of their own year. Names are full English names.
    """
    d = _col(d)
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "iso_week": F.weekofyear(d),
        "day": F.dayofmonth(d),
        "day_name": F.date_format(d, "EEEE"),
    }


def day_part(hour: Column | str, parts: Sequence[tuple[int, str]] = DAY_PARTS) -> Column:
    """Label of the half-open hour range ``[start, next start)`` that ``hour`` falls in."""
    hour = _col(hour)
    ordered = sorted(parts)
    expr = None
    for (start, label), nxt in zip(ordered, [p[0] for p in ordered[1:]] + [None]):
        cond = hour >= start if nxt is None else (hour >= start) & (hour < nxt)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
