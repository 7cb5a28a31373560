"""Date and time expressions for timezone-naive timestamps.

Log timestamps have no time zone. `date_trunc`, `timestamp_diff` and `unix_timestamp` first convert them
to the session time zone, which shifts values around DST transitions. These expressions avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trunc, window


def date_literal(day: date) -> Column:
    """Return a date literal that, unlike `lit`, is correct for any year, including sentinels such as 0001-01-01."""
    return lit(day.isoformat()).cast("date")


def calendar_date(time_col: str = "ts") -> Column:
    return col(time_col).cast("date")


def time_bucket_start(seconds: int, time_col: str = "ts") -> Column:
    """Return the start of the tumbling window of length `seconds` that contains the timestamp."""
    return window(time_col, f"{seconds} seconds").start


def hour_start(time_col: str = "ts") -> Column:
    return time_bucket_start(3600, time_col)


def week_start(time_col: str = "ts") -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(calendar_date(time_col), "week")


def month_start(time_col: str = "ts") -> Column:
    return trunc(calendar_date(time_col), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`. Assumes `end >= start`."""
    return (end - start).cast("long")


def epoch_seconds(time_col: str = "ts") -> Column:
    """Return fractional seconds since 1970-01-01 in wall-clock time."""
    return (
        (col(time_col) - lit("1970-01-01").cast("timestamp_ntz"))
        .cast("decimal(18,6)")
        .cast("double")
    )
