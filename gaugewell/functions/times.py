"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    length,
    lit,
    lpad,
    pmod,
    substr,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_DATE = r"\d{4}-\d\d-\d\d"
_ISO_WITH_ZONE_PATTERN = rf"\A{_DATE}[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
_ISO_WITHOUT_ZONE_PATTERN = rf"\A{_DATE}([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?\z"
_MIDNIGHT = "yyyy-mm-ddT00:00:00"


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format `duration` as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration.total_seconds():f} seconds"


def timestamp_or_now(now: datetime | None) -> Column:
    """Return `now`, which must be timezone-aware, or the current timestamp if it is None."""
    return time_before(now, timedelta(0))


def time_before_sql(now: datetime | None, duration: timedelta) -> str:
    """Build SQL for `now` minus `duration`, using `current_timestamp()` if `now` is None."""
    now_micros = (
        "unix_micros(current_timestamp())" if now is None else to_micros(now - _EPOCH)
    )
    return f"timestamp_micros({now_micros} - {to_micros(duration)})"


def time_before(now: datetime | None, duration: timedelta) -> Column:
    """Return `now` minus `duration`. The result is constant-folded, allowing predicate pushdown."""
    return expr(time_before_sql(now, duration))


def subtract_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Subtract exactly `duration` from `timestamp`."""
    return timestamp_micros(unix_micros(timestamp) - to_micros(duration))


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round `timestamp` down to a multiple of `interval` since the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def format_period(timestamp: Column | str, hourly: bool) -> Column:
    """Format `timestamp` as a UTC date (2025-03-11) or, if `hourly`, a UTC hour (2025-03-11T07)."""
    day = utc_date(timestamp).cast("string")
    hour = pmod(floor(unix_seconds(timestamp) / HOUR.total_seconds()), lit(24))
    return concat(day, lit("T"), lpad(hour.cast("string"), 2, "0")) if hourly else day


def day_of(period: str) -> str:
    """Return the date part of a `format_period` string."""
    return period.partition("T")[0]


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset; return null if invalid.

    A plain cast is too lenient for device data: it parses `2024` as a year and `12:00` as today.
    """
    padding = substr(lit(_MIDNIGHT), length(text) + 1)
    normalized = when(text.rlike(_ISO_WITH_ZONE_PATTERN), text).when(
        text.rlike(_ISO_WITHOUT_ZONE_PATTERN), concat(text, padding, lit("Z"))
    )
    return normalized.try_cast("timestamp")
