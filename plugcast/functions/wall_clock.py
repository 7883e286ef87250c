"""Arithmetic on timestamps without a time zone (`timestamp_ntz`).

`date_trunc` and `timestampdiff` convert through the session time zone and shift times that fall in a
daylight-saving gap. These expressions use only time-zone-independent intervals, so every day has 24 hours.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of whole hours from `start` to `end`."""
    return (end - start).cast("interval hour").cast("int")


def add_hours(timestamp: Column, hours: Column | int) -> Column:
    """Add a whole number of hours to a timestamp."""
    return timestamp + make_dt_interval(lit(0), lit(hours))


def start_of_day(date: Column) -> Column:
    """Convert a date to a timestamp at midnight."""
    return date.cast("timestamp_ntz")


def start_of_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return add_hours(start_of_day(timestamp.cast("date")), hour(timestamp))


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Create a `timestamp_ntz` literal; `lit` alone would interpret the value in the system time zone."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")
