"""UTC date and time arithmetic.

All calculations are epoch-based, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def time_bucket_index(time: Column | str, interval: timedelta) -> Column:
    """Return the epoch-based index of the ``interval``-wide bucket containing ``time``; negative before 1970."""
    micros = F.unix_micros(time)
    width = F.lit(interval // MICROSECOND)
    return F.call_function("div", micros - F.pmod(micros, width), width)


def time_bucket_start(bucket_index: Column, interval: timedelta) -> Column:
    """Return the start timestamp of the bucket at ``bucket_index``."""
    return F.timestamp_micros(bucket_index * (interval // MICROSECOND))


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(time, DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return time_bucket_start(time_bucket_index(time, HOUR), HOUR)


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def utc_week_start(time: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return week_start(utc_day(time))


def is_within_gap(
    earlier: Column | str, later: Column | str, max_gap: timedelta
) -> Column:
    """Return whether ``later`` is at most ``max_gap`` after ``earlier``."""
    return F.unix_micros(later) - F.unix_micros(earlier) <= max_gap // MICROSECOND
