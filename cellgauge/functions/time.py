"""Epoch-millisecond arithmetic. All times are UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
WINDOW_MS = 15 * MINUTE_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MAX_TIMESTAMP_MS = (2**63 - 1) // 1000


def epoch_ms(iso_string: str) -> int:
    """Parse an ISO date or datetime to epoch milliseconds, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(iso_string)
    return (parsed.replace(tzinfo=parsed.tzinfo or UTC) - _EPOCH) // timedelta(
        milliseconds=1
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def in_range(ms: Column | str, start: int | None, end: int | None) -> Column:
    """Return whether the time is in ``[start, end)``. Passing ``None`` leaves that side unbounded."""
    after_start = F.lit(True) if start is None else _to_column(ms) >= start
    return after_start if end is None else after_start & (_to_column(ms) < end)


def period_start(ms: Column | str, length_ms: int = WINDOW_MS) -> Column:
    """Round a time down to the start of its epoch-aligned period. Periods are end-exclusive."""
    return F.try_subtract(ms, F.pmod(ms, F.lit(length_ms)))


def from_epoch_ms(ms: Column | str, whole_seconds: bool = False) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null instead of failing on overflow."""
    ms = period_start(ms, SECOND_MS) if whole_seconds else _to_column(ms)
    return F.when(
        ms.between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS), F.timestamp_millis(ms)
    )


def to_epoch_ms(timestamp: Column | str, whole_seconds: bool = False) -> Column:
    """Convert a timestamp to epoch milliseconds."""
    return (
        F.unix_seconds(timestamp) * SECOND_MS
        if whole_seconds
        else F.unix_millis(timestamp)
    )


def hour_of_day(ms: Column | str) -> Column:
    """Return the hour of day, from 0 to 23."""
    return F.floor(F.pmod(ms, F.lit(DAY_MS)) / HOUR_MS).cast("int")


def is_weekend(ms: Column | str) -> Column:
    """Return whether the time is on a Saturday or Sunday (day offsets 2 and 3, as the epoch is a Thursday)."""
    return F.floor(F.pmod(ms, F.lit(7 * DAY_MS)) / DAY_MS).isin(2, 3)


def utc_date(ms: Column | str) -> Column:
    """Return the UTC date, or null outside the years 1 to 9999."""
    ms = _to_column(ms)
    in_date_range = ms.between(
        epoch_ms("0001-01-01"), epoch_ms("9999-12-31 23:59:59.999")
    )
    return F.when(
        in_date_range, F.date_from_unix_date(F.floor(ms / DAY_MS).cast("int"))
    )


def hour_label(ms: Column | str) -> Column:
    """Format a time as an hourly partition name, such as ``2025.03.18.10``. Labels sort chronologically."""
    day = F.translate(utc_date(ms).cast("string"), "-", ".")
    return F.concat(day, F.lit("."), F.lpad(hour_of_day(ms).cast("string"), 2, "0"))
