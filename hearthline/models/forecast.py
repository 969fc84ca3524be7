"""Top-down seasonal forecast of monthly sales per county.

Most counties have too few sales to estimate their own seasonality, so the market total is forecast and
then allocated to counties in proportion to their historical sales.
"""

from collections import defaultdict
from collections.abc import Mapping
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from hearthline.functions.dates import month_label, month_number, parse_month_number
from hearthline.operators.shaping import build_report, filter_without_pushdown
from hearthline.scaling.checkpoints import checkpoint
from hearthline.schema import COUNTY


def forecast_sales(
    sales: DataFrame, first_month: str, last_month: str, horizon: int = 6
) -> DataFrame:
    """Train on ``first_month`` through ``last_month`` and forecast the next ``horizon`` months.

    Return forecast and actual sales, one row per county and forecast month. Counties with no history are omitted.
    """
    train_months = range(
        parse_month_number(first_month), parse_month_number(last_month) + 1
    )
    forecast_months = range(train_months.stop, train_months.stop + horizon)
    month, count = col("month"), col("count")
    sale_months = sales.dropna(subset=COUNTY).select(
        COUNTY, month_number("close_date").alias("month")
    )
    counts = checkpoint(
        filter_without_pushdown(
            sale_months, month.between(train_months.start, forecast_months[-1])
        )
        .groupBy(COUNTY, "month")
        .count()
    )

    market_sales = dict(
        counts.filter(month < train_months.stop)
        .groupBy("month")
        .agg(F.sum(count))
        .collect()
    )
    market_forecast = forecast_monthly_sales(
        {month_num: market_sales.get(month_num, 0) for month_num in train_months},
        forecast_months,
    )
    county_sales = counts.groupBy(COUNTY).agg(
        F.sum(when(month < train_months.stop, count)).alias("past_sales"),
        *[
            F.sum(when(month == month_num, count).otherwise(0)).alias(
                f"sales_{month_num}"
            )
            for month_num in forecast_months
        ],
    )
    rows = [
        {
            COUNTY: col(COUNTY),
            "yr_mo": month_label(lit(month_num)),
            "actual_sales": col(f"sales_{month_num}"),
            "forecast_sales": try_divide("past_sales", lit(sum(market_sales.values())))
            * market_forecast[month_num],
        }
        for month_num in forecast_months
    ]
    return build_report(county_sales.dropna(subset="past_sales"), rows)


def forecast_monthly_sales(
    history: Mapping[int, int], forecast_months: range
) -> dict[int, float]:
    """Forecast each month as its seasonal mean, scaled by the last twelve months' actual-to-seasonal ratio."""
    sales_by_calendar_month = defaultdict(list)
    for month_num, sales in history.items():
        sales_by_calendar_month[month_num % 12].append(sales)

    def seasonal_mean(month_num: int) -> float:
        return fmean(sales_by_calendar_month.get(month_num % 12) or history.values())

    trailing_months = sorted(history)[-12:]
    seasonal_total = sum(map(seasonal_mean, trailing_months))
    level = (
        sum(history[month_num] for month_num in trailing_months) / seasonal_total
        if seasonal_total
        else 0.0
    )
    return {
        month_num: seasonal_mean(month_num) * level for month_num in forecast_months
    }
