"""Time arithmetic that does not depend on the session time zone.

Differences are computed on epoch microseconds with integral division, which
truncates toward zero, so 0.9 s to 2.1 s is one second.  Calendar days are
UTC days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _c(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def micros(ts: str | Column) -> Column:
    """Epoch microseconds of a timestamp (TIMESTAMP or TIMESTAMP_NTZ)."""
    return F.unix_micros(_c(ts).cast("timestamp"))


def truncating_div(value: Column, divisor: int) -> Column:
    """Integral division of a long by a positive constant, truncated toward zero."""
    return F.call_function("div", value.cast("long"), F.lit(divisor).cast("long"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero; NULL if either is NULL."""
    return truncating_div(micros(end) - micros(start), MICROS_PER_SECOND)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero."""
    return truncating_div(micros(end) - micros(start), MICROS_PER_HOUR)


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_midnight(day: str | Column) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(_c(day).cast("date")).cast("long") * F.lit(MICROS_PER_DAY))


def as_date(as_of: _dt.date | str | None) -> _dt.date | None:
    if as_of is None or isinstance(as_of, _dt.date):
        return as_of
    return _dt.date.fromisoformat(as_of)


def as_date_column(as_of: _dt.date | str | None) -> Column:
    """A date literal, or the current date when ``as_of`` is None."""
    day = as_date(as_of)
    return F.current_date() if day is None else F.lit(day)


def lookback_cutoff(as_of: _dt.date | str | None, months: int = 12) -> Column:
    """Midnight UTC of ``as_of`` minus ``months`` calendar months (29 February maps to 28 February)."""
    return utc_midnight(F.add_months(as_date_column(as_of), -months))
