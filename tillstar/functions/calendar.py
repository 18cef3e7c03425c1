"""Date and time expressions that are independent of the locale and session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    dayname,
    dayofmonth,
    floor,
    format_string,
    quarter,
    timestamp_micros,
    unix_micros,
    when,
)

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTH_COLUMNS = ("year", "quarter", "month")
UNDATED = "undated"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def date_key(date: Column) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(date) * 10000 + F.month(date) * 100 + dayofmonth(date)


def month_parts(date: Column) -> dict[str, Column]:
    """Return the grouping columns for monthly reports."""
    return {"year": F.year(date), "quarter": quarter(date), "month": F.month(date)}


def date_parts(date: Column) -> dict[str, Column]:
    """Return the key and calendar columns of the date dimension."""
    return {
        "date_key": date_key(date),
        **month_parts(date),
        "day": dayofmonth(date),
        "day_of_week": dayname(date),
    }


def month_label(year: Column, month: Column) -> Column:
    """Format a month as yyyy-MM, or return `undated` if the year is null."""
    return when(year.isNull(), UNDATED).otherwise(
        format_string("%04d-%02d", year, month)
    )


def time_slot(timestamp: Column, interval: timedelta) -> Column:
    """Return a timestamp's bucket index, using buckets of width `interval` starting at the epoch."""
    return floor(unix_micros(timestamp) / to_micros(interval))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_slot(timestamp, timedelta(days=1)).cast("int"))


def shift_timestamp(timestamp: Column, duration: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))
