"""Date arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, format_string, lit, month, year

from hearthline.functions.columns import ColumnOrName, built_once, column

SECONDS_PER_DAY = 86_400


def timestamp_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from an ISO 8601 string."""
    return lit(text).cast("timestamp_ntz")


@built_once
def month_key(timestamp: ColumnOrName) -> Column:
    """Return the calendar month as ``yyyy-MM``."""
    return column(timestamp).cast("date").cast("string").substr(1, 7)


@built_once
def month_number(timestamp: ColumnOrName) -> Column:
    """Return the number of months since year 0, for use in month arithmetic."""
    date = column(timestamp).cast("date")
    return year(date) * 12 + month(date) - 1


def parse_month_number(key: str) -> int:
    """Parse a ``yyyy-MM`` or ``yyyyMM`` string into a :func:`month_number`."""
    return int(key[:4]) * 12 + int(key[-2:]) - 1


def month_label(number: ColumnOrName) -> Column:
    """Format a :func:`month_number` as ``yyyy-MM``."""
    number = column(number)
    return format_string("%04d-%02d", floor(number / 12), number % 12 + 1)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (column(end) - column(start)).cast("long")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return seconds_between(timestamp_literal("1970-01-01"), timestamp)


@built_once
def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed 24-hour days, rounded down: 23:00 to 01:00 is 0 days, and minus one hour is -1."""
    return floor(seconds_between(start, end) / SECONDS_PER_DAY)
