"""Epoch-based timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
FIRST_MILLI = -62_135_596_800_000
LAST_MILLI = 253_402_300_799_999


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def epoch_micros(dt: datetime) -> int:
    """Convert a timezone-aware datetime to epoch microseconds."""
    return to_micros(dt - _EPOCH)


def to_datetime(since_epoch_micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=since_epoch_micros)


def next_aligned_time(dt: datetime, size: timedelta) -> datetime:
    """Return the first epoch-aligned multiple of `size` strictly after `dt`."""
    return dt - (dt - _EPOCH) % size + size


def timestamp_literal(dt: datetime) -> str:
    """Render a datetime as a SQL timestamp literal."""
    return f"timestamp_micros({epoch_micros(dt)}L)"


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, triggers and watermarks."""
    return f"{to_micros(duration)} microseconds"


def shift_timestamp(time: str, offset: timedelta) -> str:
    return f"timestamp_micros(unix_micros({time}) + {to_micros(offset)}L)"


def bucket_start(time: str, size: timedelta) -> str:
    """Return the start of the epoch-aligned bucket containing `time`."""
    if size <= timedelta(0):
        raise ValueError("a bucket must last longer than zero")
    return f"timestamp_micros(unix_micros({time}) - pmod(unix_micros({time}), {to_micros(size)}L))"


def bucket_end(time: str, size: timedelta) -> str:
    """Return the exclusive end of the epoch-aligned bucket containing `time`."""
    return shift_timestamp(bucket_start(time, size), size)


def floor_div(dividend: str, divisor: int) -> str:
    """Divide, rounding toward negative infinity so pre-1970 timestamps are bucketed correctly."""
    return f"({dividend} div {divisor}L - IF({dividend} % {divisor}L < 0, 1, 0))"


def utc_date(time: str) -> str:
    days = floor_div(f"unix_micros({time})", to_micros(timedelta(days=1)))
    return f"date_from_unix_date(int({days}))"


def from_epoch_millis(millis: str) -> str:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    in_range = f"{millis} >= {FIRST_MILLI}L AND {millis} <= {LAST_MILLI}L"
    return f"IF({in_range}, timestamp_millis({millis}), NULL)"


def from_epoch_nanos(nanos: str) -> str:
    return f"timestamp_micros({floor_div(nanos, 1000)})"
