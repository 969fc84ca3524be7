"""Monthly mortgage payments at the weekly rate in effect when the purchase contract was signed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    explode,
    lead,
    sequence,
    try_divide,
    when,
)

from hearthline.functions.dates import SECONDS_PER_DAY, seconds_between
from hearthline.operators.rates import parse_rate_observations
from hearthline.scaling.joins import join_dimension

MAX_RATE_AGE_DAYS = 14
LOAN_TO_VALUE_RATIO = 0.8
PAYMENT_COUNT = 360


def join_rate_as_of(
    sales: DataFrame,
    rate_series: DataFrame,
    timestamp_col: str = "purchase_contract_date",
    max_age_days: int = MAX_RATE_AGE_DAYS,
) -> DataFrame:
    """Append the latest ``rate_date`` and ``weekly_rate`` at or before ``timestamp_col``, up to ``max_age_days`` old.

    The as-of join is implemented as an equi-join on the calendar day: each observation is exploded to the days
    on which it is valid, with the timestamp at which the next one supersedes it. This avoids sorting the sales.
    """
    valid_from = col("rate_date")
    valid_to = col("_superseded")
    day = col("_day")
    observations = (
        parse_rate_observations(rate_series)
        .groupBy("rate_date")
        .agg(avg("weekly_rate").alias("weekly_rate"))
    )
    valid_days = sequence(
        valid_from.cast("date"), date_add(valid_from.cast("date"), max_age_days)
    )
    daily_rates = (
        observations.withColumn("_day", explode(valid_days))
        .withColumn(
            "_superseded",
            lead(valid_from).over(Window.partitionBy(day).orderBy(valid_from)),
        )
        .filter(valid_to.isNull() | (valid_to > day.cast("timestamp_ntz")))
    )
    is_in_effect = seconds_between(valid_from, timestamp_col).between(
        0, max_age_days * SECONDS_PER_DAY
    ) & (valid_to.isNull() | (col(timestamp_col) < valid_to))
    sales_with_day = sales.withColumn("_day", col(timestamp_col).cast("date"))
    return join_dimension(
        sales_with_day, daily_rates, ["_day"], condition=is_in_effect
    ).drop("_day", "_superseded")


def monthly_payment(
    price: Column,
    rate_percent: Column,
    loan_to_value: float = LOAN_TO_VALUE_RATIO,
    payment_count: int = PAYMENT_COUNT,
) -> Column:
    """Return the fixed payment that amortizes a loan of ``loan_to_value * price``; null unless the rate is positive."""
    monthly_rate = rate_percent / 1200
    payment = try_divide(
        loan_to_value * price * monthly_rate,
        1 - F.pow(1 + monthly_rate, -payment_count),
    )
    return when(rate_percent > 0, payment)
