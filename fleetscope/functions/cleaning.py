"""Cleaning of sensor values and times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscope.settings import MAGNITUDE_LIMIT


def finite_or_null(col: Column | str, limit: float = MAGNITUDE_LIMIT) -> Column:
    """The value when it is finite and below ``limit`` in magnitude, else null.

    NaN, both infinities and garbage such as 1e15 all become null, so that
    aggregates skip them instead of being poisoned by them (Spark orders NaN
    above every number, so ``NaN > 120`` would be true).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(limit)), c)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp, rounded down; null stays null."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(c)


def bucket_of(epoch_s: Column | str, bucket_seconds: int = 60) -> Column:
    """Epoch-aligned, half-open bucket number: floor(epoch_s / width)."""
    c = F.col(epoch_s) if isinstance(epoch_s, str) else epoch_s
    return F.floor(c / F.lit(bucket_seconds)).cast("bigint")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_day_start_micros(day: Column | str) -> Column:
    """Microseconds since the epoch at 00:00 UTC of a date."""
    c = F.col(day) if isinstance(day, str) else day
    return F.unix_date(c).cast("bigint") * F.lit(86_400_000_000)


def canonical_id(vehicle_id: Column | str) -> Column:
    """An id without spaces at its ends, and without the ``.0`` that an export adds to a whole number."""
    c = F.col(vehicle_id) if isinstance(vehicle_id, str) else vehicle_id
    return F.regexp_replace(F.trim(c), r"\A([0-9]+)\.0\z", "$1")
