"""UTC date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROS_PER_SECOND = 1_000_000

# Regex components of an ISO 8601 timestamp.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO date with optional time and offset (default UTC), or return null if invalid.

    A plain cast would also accept ``2024`` or ``12:30``, and would use the session time zone.
    """
    is_iso = text.rlike(
        rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN}(?:{_SECONDS_PATTERN})?{_OFFSET_PATTERN}?)?\z"
    )
    after_minutes = F.substr(text, F.lit(17))
    has_offset = text.endswith("Z") | text.contains("+") | after_minutes.contains("-")
    normalized = F.concat(
        F.rpad(text, 16, "T00:00"),
        F.when(after_minutes.startswith(":"), "").otherwise(":00"),
        after_minutes,
        F.when(has_offset, "").otherwise("Z"),
    )
    return F.when(is_iso, normalized).try_cast("timestamp")


def parse_join_time(text: Column) -> Column:
    """Parse a member's ``yyyy-MM-dd HH:mm:ss`` join time as UTC, or return null if invalid."""
    is_valid = text.rlike(rf"\A{_DATE_PATTERN} \d\d:\d\d:\d\d\z")
    return F.when(is_valid, F.concat(text, F.lit("Z"))).try_cast("timestamp")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed microseconds. Subtracting timestamps directly would include DST shifts."""
    return F.unix_micros(end) - F.unix_micros(start)


def shift_timestamp(timestamp: Column | str, delta: timedelta) -> Column:
    """Shift a timestamp by the elapsed time ``delta``, which may be negative."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(delta))


def time_bucket_index(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the time bucket index since the Unix epoch. ``bucket_size`` must be whole seconds."""
    return F.floor(F.unix_seconds(timestamp) / bucket_size.total_seconds())


def epoch_day(timestamp: Column | str) -> Column:
    return time_bucket_index(timestamp, DAY).cast("int")


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(epoch_day(timestamp))


def utc_hour(timestamp: Column | str) -> Column:
    return F.pmod(time_bucket_index(timestamp, HOUR), F.lit(24)).cast("int")


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month as ``yyyy-MM``."""
    return F.substring(utc_day(timestamp).cast("string"), 1, 7)


def month_number(timestamp: Column | str) -> Column:
    """Return the months since January of year 0, so that consecutive months differ by one."""
    day = utc_day(timestamp)
    return F.year(day) * 12 + F.month(day) - 1


def format_month(month_index: Column) -> Column:
    """Format a ``month_number`` value as ``yyyy-MM``."""
    year = F.floor(month_index / 12).cast("int")
    month = F.pmod(month_index, F.lit(12)) + 1
    return F.substring(F.make_date(year, month, F.lit(1)).cast("string"), 1, 7)


def year_part(year_month: Column | str) -> Column:
    """Extract ``yyyy`` from a ``yyyy-MM`` string."""
    return F.substring(year_month, 1, 4)


def month_part(year_month: Column | str) -> Column:
    """Extract ``MM`` from a ``yyyy-MM`` string."""
    return F.substring(year_month, 6, 2)
