"""Time arithmetic in UTC that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, floor, lit, pmod, unix_micros

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to fractional seconds since the Unix epoch."""
    return unix_micros(timestamp) / 1e6


def seconds_to_millis(seconds: Column) -> Column:
    """Convert seconds to milliseconds, rounded to the nearest integer."""
    return F.round(seconds * 1000).try_cast("bigint")


def epoch_day(seconds: Column) -> Column:
    """Convert epoch seconds to UTC days since the Unix epoch, rounding down."""
    return floor(seconds / SECONDS_PER_DAY)


def epoch_day_to_date(day: Column) -> Column:
    """Convert an :func:`epoch_day` to a date."""
    return date_from_unix_date(day.try_cast("int"))


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return epoch_day_to_date(epoch_day(seconds))


def days_since_monday(day: Column) -> Column:
    """Return the weekday of an :func:`epoch_day`, with Monday as 0. Epoch day 0 was a Thursday."""
    return pmod(day + 3, lit(7))
