"""Ratio, percentage and rounding expressions used in reports."""

from pyspark.sql import Column
from pyspark.sql.functions import count, rint, try_divide, when

from hearthline.functions.columns import ColumnOrName, built_once, column


def round_half_even(number: ColumnOrName, digits: int) -> Column:
    """Round to ``digits`` decimal places by scaling, rounding half to even and scaling back.

    Spark's ``round`` and ``bround`` use the decimal representation instead, and give different results for
    values such as 0.125 and 1.015.
    """
    scale = float(10**digits)
    return rint(column(number) * scale) / scale


def percent(
    part: ColumnOrName, total: ColumnOrName, digits: int | None = None
) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0. Round if ``digits`` is given."""
    percentage = try_divide(column(part), column(total)) * 100
    return percentage if digits is None else round_half_even(percentage, digits)


def non_null_percent(value: ColumnOrName, digits: int | None = None) -> Column:
    """Aggregate a group to the percentage of rows in which ``value`` is not null."""
    return percent(count(column(value)), count("*"), digits)


@built_once
def guarded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio if the denominator is positive, otherwise null."""
    denominator = column(denominator)
    return when(denominator > 0, column(numerator) / denominator)
