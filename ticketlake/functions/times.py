"""Calendar and duration arithmetic on timezone-naive timestamps.

Ticket timestamps have no time zone. `date_trunc`, `timestampdiff` and `unix_timestamp` would first convert them to the
session time zone, where daylight saving shifts them; these expressions give the same result in any session.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, call_function, col, lit, trunc, year

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = date(1970, 1, 1)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def midnight(day: date) -> Column:
    """Return the start of `day` as a timezone-naive timestamp."""
    return lit(day).cast("timestamp_ntz")


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return whole units from `start` to `end`, truncated toward zero: 59 minutes is 0 hours, -90 minutes is -1."""
    return call_function("div", _to_column(end) - _to_column(start), lit(unit))


def day_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return _to_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(day_of(timestamp), "month")


def year_of(timestamp: Column | str) -> Column:
    """Return the year of a timestamp as a 64-bit integer."""
    return year(day_of(timestamp)).cast("long")


def month_number(timestamp: Column | str) -> Column:
    """Return the number of months since January 1970, so that consecutive months differ by one."""
    day = day_of(timestamp)
    return (year(day) - EPOCH.year) * 12 + F.month(day) - 1


def month_from_number(number: Column | str) -> Column:
    """Convert a `month_number` value back to the first day of that month."""
    return add_months(lit(EPOCH), _to_column(number))


def in_months(month: Column | str, months: Collection[date | None]) -> Column:
    """Return whether `month` is in `months`, where `None` matches a null month. The result is never null."""
    is_listed = _to_column(month).isin([value for value in months if value is not None])
    return (
        is_listed | _to_column(month).isNull()
        if None in months
        else is_listed & _to_column(month).isNotNull()
    )
