"""Calendar expressions every mart groups by.

All of them work on `timestamp_ntz` or `date` columns and never read the
clock: the run date is always passed in as `as_of`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .money import col_


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    """Accept an ISO string, a date or a datetime and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day(ts: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(col_(ts))


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(col_(ts)), "month")


def month_key(ts: str | Column) -> Column:
    """Integer month key year * 100 + month."""
    c = col_(ts)
    return (F.year(c) * 100 + F.month(c)).cast("int")


def month_index(ts: str | Column) -> Column:
    """Months since year 0; differences count calendar month boundaries."""
    c = col_(ts)
    return (F.year(c) * 12 + F.month(c)).cast("int")


def weekday(ts: str | Column) -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.weekday(F.to_date(col_(ts))).cast("int")


def on_days(ts: str | Column, first: dt.date, last_exclusive: dt.date) -> Column:
    """Timestamp falls on a calendar day in [first, last_exclusive).

    Written as a range on the raw timestamp so it reaches the Parquet scan as
    a pushed filter.
    """
    c = col_(ts)
    lo = dt.datetime.combine(first, dt.time())
    hi = dt.datetime.combine(last_exclusive, dt.time())
    return (c >= F.lit(lo).cast("timestamp_ntz")) & (c < F.lit(hi).cast("timestamp_ntz"))
