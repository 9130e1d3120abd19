"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def as_utc(value: date | datetime) -> datetime:
    """Interpret a date or naive datetime as UTC; return aware datetimes unchanged."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def timestamp_literal(value: date | datetime) -> Column:
    """Build a timestamp literal; see :func:`as_utc`."""
    return F.lit(as_utc(value).isoformat()).cast("timestamp")


def time_slot(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of a timestamp's ``seconds``-long bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def slot_start(timestamp: Column | str, seconds: int) -> Column:
    """Floor a timestamp to the start of its ``seconds``-long bucket."""
    return F.timestamp_seconds(time_slot(timestamp, seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(timestamp, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, floored to whole seconds, so -0.5 becomes -1."""
    return F.unix_seconds(F.timestamp_micros(micros_between(start, end)))


def truncate_to_second(timestamp: Column | str) -> Column:
    """Truncate to whole seconds, the finest file time precision that storage clients agree on."""
    return F.timestamp_seconds(F.unix_seconds(timestamp))
