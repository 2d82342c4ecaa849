"""Date helpers. Source timestamps are timezone-naive, and no timezone conversion is applied."""

from pyspark.sql import Column
from pyspark.sql.functions import col, dayofmonth, floor, month, trunc, year


def day_of(timestamp: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(timestamp).cast("date")


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Return the first day of a date's month."""
    return trunc(day, "month")


def completed_years(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole years between two dates; negative if ``end`` is earlier."""
    return floor((date_key(end) - date_key(start)) / 10000)
