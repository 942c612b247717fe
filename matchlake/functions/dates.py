"""UTC calendar arithmetic on epoch seconds, independent of the session's time zone."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def floor_div(value: Column, divisor: int) -> Column:
    """Divide by a positive constant using exact 64-bit arithmetic, rounding towards negative infinity."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def millis_to_seconds(milliseconds: Column) -> Column:
    """Convert epoch milliseconds to epoch seconds, rounding down."""
    return floor_div(milliseconds, 1000)


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def utc_month(seconds: Column) -> Column:
    """Convert epoch seconds to the first day of the UTC month."""
    return F.trunc(utc_date(seconds), "month")


def last_date_before(seconds: Column) -> Column:
    """Return the latest UTC date that starts strictly before the given epoch second."""
    return utc_date(seconds - 1)


def midnight_epoch_seconds(day: date) -> int:
    """Return midnight UTC at the start of the given date, in epoch seconds."""
    return calendar.timegm((day.year, day.month, day.day, 0, 0, 0))
