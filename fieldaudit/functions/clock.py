"""Timestamp arithmetic that doesn't depend on the session time zone.

Timestamps are ``timestamp_ntz`` and durations are day-time intervals, stored as integer microseconds.
Sums of durations are therefore exact in any row order, and are cast to double only at the end.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_HALF_HOUR_SECONDS = 1800


def timestamp_ntz_literal(time: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def span(seconds: int) -> Column:
    """Create an interval literal from a number of seconds."""
    return F.expr(f"INTERVAL '{seconds}' SECOND")


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return interval.cast("decimal(19, 6)").cast("double")


def sum_interval_seconds(interval: Column) -> Column:
    """Aggregate intervals into their exact sum in seconds, or 0 if there are none."""
    return F.coalesce(interval_to_seconds(F.sum(interval)), F.lit(0.0))


def to_local_time(utc_time: Column, offset: Column) -> Column:
    """Apply an offset like ``-03:30`` to a UTC timestamp. A null or malformed offset is treated as zero."""
    minutes = F.substring(offset, -5, 2).cast("int") * 60 + F.substring(
        offset, -2, 2
    ).cast("int")
    signed_minutes = minutes * F.when(offset.startswith("-"), -1).otherwise(1)
    is_valid = offset.rlike(r"\A[+-]?[0-9]{2}:[0-9]{2}\z")
    return utc_time + span(60) * F.when(is_valid, signed_minutes).otherwise(0)


def nearest_half_hour(time: Column) -> Column:
    """Round the time of day to the nearest half hour, from 0.0 to 23.5. Ties round to the full hour."""
    return (
        F.rint(interval_to_seconds(time - _truncate_to_day(time)) / _HALF_HOUR_SECONDS)
        % 48
        / 2
    )


def half_hour_start(time: Column) -> Column:
    """Truncate a timestamp to the half hour (minute 0 or 30)."""
    midnight = _truncate_to_day(time)
    return midnight + span(_HALF_HOUR_SECONDS) * F.floor(
        interval_to_seconds(time - midnight) / _HALF_HOUR_SECONDS
    )


def period_start(time: Column, period: str) -> Column:
    """Return the start date of the timestamp's ``week`` (Monday) or ``month``."""
    return F.trunc(time.cast("date"), period)


def _truncate_to_day(time: Column) -> Column:
    return time.cast("date").cast("timestamp_ntz")
