"""Arithmetic on wall-clock (``TIMESTAMP_NTZ``) timestamps, where every day has 24 hours.

``date_trunc``, ``unix_seconds`` and ``timestampdiff`` use the session time zone and shift timestamps around
daylight saving transitions. Measuring intervals from a fixed epoch gives the same result in every session.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, trunc

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
HOURS_PER_WEEK = 7 * 24


def _epoch() -> Column:
    """Return the epoch: a Monday midnight no later than any parseable timestamp, so offsets are never negative."""
    return expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")


def hour_interval(hours: Column | int) -> Column:
    """Return an interval of the given number of hours."""
    return lit(hours).cast("interval hour")


def interval_to_hours(interval: Column) -> Column:
    """Return the number of whole hours in an interval."""
    return interval.cast("interval hour").cast("bigint")


def to_second_index(time: Column) -> Column:
    return (time - _epoch()).cast("bigint")


def to_hour_index(time: Column) -> Column:
    return interval_to_hours(time - _epoch())


def from_second_index(index: Column) -> Column:
    """Convert a second index to a timestamp; the inverse of :func:`to_second_index`."""
    return _epoch() + index.cast("interval second")


def from_hour_index(index: Column) -> Column:
    """Convert an hour index to a timestamp; the inverse of :func:`to_hour_index`."""
    return _epoch() + hour_interval(index)


def truncate_to_hour(time: Column) -> Column:
    return _epoch() + (time - _epoch()).cast("interval hour")


def offset_within_hour(time: Column) -> Column:
    """Return the interval elapsed since the start of the timestamp's hour."""
    return time - truncate_to_hour(time)


def month_start(time: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(time.cast("date"), "month")
