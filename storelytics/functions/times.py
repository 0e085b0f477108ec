"""Zone-less timestamp arithmetic.

Store times are TIMESTAMP_NTZ; differences are taken in microseconds so no
session time zone or daylight-saving rule can shift them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def ntz_literal(value: dt.datetime | str | Column) -> Column:
    """A TIMESTAMP_NTZ literal from a naive datetime or an ISO string."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def hours_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def days_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / F.lit(float(MICROS_PER_DAY))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from start to end, rounded down."""
    return F.floor(micros_between(start, end) / F.lit(MICROS_PER_DAY))


def hour_start(ts: Column) -> Column:
    """The zone-less timestamp truncated to its hour, without passing through
    the session time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
