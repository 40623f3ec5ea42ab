"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from backsight.functions.columns import ColumnOrName, as_column


def timestamp_ntz_lit(value: date) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight at the start of that day."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def day_of(time: ColumnOrName) -> Column:
    """Return the date of a timestamp."""
    return as_column(time).cast("date")


def start_of_day(day: ColumnOrName) -> Column:
    """Convert a date to its start-of-day timestamp."""
    return as_column(day).cast("timestamp_ntz")


def ceil_to_day(time: ColumnOrName) -> Column:
    """Round a timestamp up to a date. A timestamp at exactly midnight keeps its date."""
    day = day_of(time)
    return F.date_add(day, (as_column(time) > start_of_day(day)).cast("int"))


def month_of(time: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(day_of(time), "month")


def quarter_of(time: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its calendar quarter."""
    return F.trunc(day_of(time), "quarter")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("long")


def in_time_range(time: ColumnOrName, start: date, end: date | None = None) -> Column:
    """Test whether `start <= time < end`. The column is compared directly to allow predicate pushdown."""
    at_or_after_start = as_column(time) >= timestamp_ntz_lit(start)
    return (
        at_or_after_start
        if end is None
        else at_or_after_start & (as_column(time) < timestamp_ntz_lit(end))
    )
