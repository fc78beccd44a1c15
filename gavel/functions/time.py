"""UTC calendar arithmetic on timestamp columns.

Spark's date functions follow the session time zone. These helpers work on
epoch microseconds instead, so a "UTC day" or "UTC hour" is the same whatever
the session is configured with. All of them are built-in expressions and stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gavel.settings import to_utc

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value) -> Column:
    """A timestamp literal for a time parameter, read as UTC."""
    return F.lit(to_utc(value))


def utc_date(c) -> Column:
    """Calendar date in UTC of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / MICROS_PER_DAY).cast("int"))


def utc_month(c) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(c), "month")


def utc_window_start(c, width_micros: int) -> Column:
    """Start of the epoch-aligned window of the given width holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(c)) / width_micros) * width_micros)


def utc_hour(c) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return utc_window_start(c, MICROS_PER_HOUR)


def seconds_between(start, end) -> Column:
    """end - start in seconds, as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_SECOND))


def hours_between(start, end) -> Column:
    """end - start in hours, as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_HOUR))


def days_between(start, end) -> Column:
    """Whole days from start to end, rounded toward minus infinity, as an int."""
    return F.floor((F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / MICROS_PER_DAY).cast("int")
