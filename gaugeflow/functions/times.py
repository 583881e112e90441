"""Date and time helpers for ``timestamp_ntz``. No result depends on the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    datediff,
    expr,
    floor,
    lit,
    pmod,
    trunc,
    unix_timestamp,
    when,
    year,
)

OPERATIONAL_DAY_START = timedelta(hours=12)
OPERATIONAL_DAY_END = timedelta(hours=11)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone."""
    return lit(value.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def interval_lit(value: timedelta) -> Column:
    """Create an interval literal with microsecond precision."""
    return expr(f"INTERVAL {value // timedelta(microseconds=1)} MICROSECONDS")


def truncate_to_date(timestamp_col: str = "datetime") -> Column:
    """Truncate a timestamp column to its calendar date."""
    return col(timestamp_col).cast("date")


def truncate_to_month(timestamp_col: str = "datetime") -> Column:
    """Truncate a date or timestamp column to the first day of its month."""
    return trunc(truncate_to_date(timestamp_col), "month")


def truncate_to_period(months: Column | int, timestamp_col: str = "datetime") -> Column:
    """Truncate a timestamp to the first day of its ``months``-month period, such as a quarter."""
    month = truncate_to_month(timestamp_col)
    return add_months(month, -pmod(year(month) * 12 + F.month(month) - 1, lit(months)))


def in_date_range(start: Column | date, end: Column | date) -> Column:
    """Check whether the date of ``datetime`` is between ``start`` and ``end``, inclusive."""
    return truncate_to_date().between(lit(start), lit(end))


def in_row_date_range() -> Column:
    """Check whether ``datetime`` is between a row's ``start_date`` and ``end_date``, inclusive."""
    return in_date_range(col("start_date"), col("end_date"))


def days_in_range(
    start: Column | str = "start_date", end: Column | str = "end_date"
) -> Column:
    """Count the days in an inclusive date range."""
    return datediff(end, start).cast("long") + 1


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def time_bucket(duration: timedelta, timestamp_col: str = "datetime") -> Column:
    """Return the index of the tumbling window of size ``duration`` that contains the timestamp."""
    return floor(unix_timestamp(timestamp_col) / duration.total_seconds())


def operational_day(timestamp_col: str = "datetime") -> Column:
    """Assign a timestamp to operational day D, which runs from 12:00 on D-1 to 11:00 on D.

    Both bounds are inclusive. Times after 11:00 and before noon belong to no day and return null.
    """
    timestamp = col(timestamp_col)
    day = date_add((timestamp - interval_lit(OPERATIONAL_DAY_START)).cast("date"), 1)
    return when(
        timestamp <= day.cast("timestamp_ntz") + interval_lit(OPERATIONAL_DAY_END), day
    )
