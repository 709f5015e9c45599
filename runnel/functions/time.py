"""Epoch-aligned time buckets that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_SECONDS = {
    "millisecond": 0.001,
    "milliseconds": 0.001,
    "second": 1,
    "seconds": 1,
    "minute": 60,
    "minutes": 60,
    "hour": 3600,
    "hours": 3600,
    "day": 86400,
    "days": 86400,
}


def duration_micros(duration: str | int | float) -> int:
    """Microseconds in a duration such as ``"5 minutes"``; a number is seconds."""
    if isinstance(duration, (int, float)):
        return int(duration * 1_000_000)
    amount, unit = duration.split()
    return int(float(amount) * _UNIT_SECONDS[unit.lower()] * 1_000_000)


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a ``timestamp`` (or UTC ``timestamp_ntz``)."""
    return F.unix_micros(ts.cast("timestamp"))


def floor_time(ts: Column, duration: str | int | float, ntz: bool = False) -> Column:
    """Start of the epoch-aligned bucket of ``duration`` that holds ``ts``."""
    width = duration_micros(duration)
    start = F.timestamp_micros(F.floor(micros(ts) / F.lit(width)) * F.lit(width))
    return start.cast("timestamp_ntz") if ntz else start


def bucket_index(ts: Column, duration: str | int | float) -> Column:
    """Index of the epoch-aligned bucket of ``duration`` that holds ``ts``."""
    return F.floor(micros(ts) / F.lit(duration_micros(duration)))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_text(ts: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format ``ts`` in UTC, independent of the session zone."""
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")), pattern)
