"""Time expressions: epoch-aligned buckets and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {
    "microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
    "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000,
}


def micros_of(duration: str | int | float) -> int:
    """Length of ``duration`` in microseconds: seconds as a number, or text like ``"5 seconds"``."""
    if isinstance(duration, (int, float)):
        return int(round(duration * 1_000_000))
    amount, unit = duration.split()
    unit = unit.lower().rstrip("s")
    return int(round(float(amount) * _UNITS[unit]))


def seconds_of(duration: str | int | float) -> float:
    """Length of ``duration`` in seconds."""
    return micros_of(duration) / 1_000_000


def bucket_index(ts: Column, width: str | int | float) -> Column:
    """Number of the epoch-aligned bucket of length ``width`` holding ``ts`` (a long)."""
    size = micros_of(width)
    return F.floor(F.unix_micros(ts) / F.lit(size)).cast("long")


def floor_time(ts: Column, width: str | int | float) -> Column:
    """Start of the half-open, epoch-aligned window of length ``width`` holding ``ts``."""
    size = micros_of(width)
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size)))


def plus(ts: Column, duration: str | int | float) -> Column:
    """``ts`` shifted by ``duration`` (exact, in microseconds)."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(micros_of(duration)))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_UNITS["day"])).cast("int"))
