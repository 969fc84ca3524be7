"""Market trends: monthly metrics, rolling medians and correlation with the mortgage rate."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    lit,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from hearthline.analytics.segments import MARKET_MEDIAN_FIELDS
from hearthline.functions.arithmetic import round_half_even
from hearthline.functions.dates import month_label, month_number
from hearthline.scaling.quantiles import exact_medians
from hearthline.schema import COUNTY, RATE, RATE_MONTH

ROLLING_MEDIAN_FIELDS = ("close_price", "price_per_sq_ft")
MIN_CORRELATION_MONTHS = 3


def compute_monthly_trend(
    sales: DataFrame, rates: DataFrame, row_bound: int | None = None
) -> DataFrame:
    """Return sales count, volume, medians, mortgage rate, and MoM and YoY price ratios per closing month."""
    dated_sales = sales.dropna(subset="close_date").select(
        month_number("close_date").alias("month"), *MARKET_MEDIAN_FIELDS
    )
    totals = [
        count("*").alias("sold_records"),
        F.sum("close_price").alias("dollar_volume"),
    ]
    monthly_stats = exact_medians(
        dated_sales,
        MARKET_MEDIAN_FIELDS,
        ["month"],
        aggregates=totals,
        row_bound=row_bound,
    )

    def lagged_price_ratio(lag_months: int) -> Column:
        # An unpartitioned window is safe here: there is one row per month, so at most 7,008 rows.
        lag_window = Window.orderBy("month").rangeBetween(-lag_months, -lag_months)
        return try_divide(
            "median_close_price", F.max("median_close_price").over(lag_window)
        )

    price_ratios = {
        "price_vs_prior_month": lagged_price_ratio(1),
        "price_vs_prior_year": lagged_price_ratio(12),
    }
    return (
        _join_monthly_rates(
            monthly_stats.withColumn("yr_mo", month_label("month")), rates
        )
        .withColumns(price_ratios)
        .drop("month")
    )


def compute_rolling_medians(
    sales: DataFrame, span_months: int = 3, row_bound: int | None = None
) -> DataFrame:
    """Compute exact medians over a trailing window of ``span_months`` for each county and month with sales."""
    month_offset = col("months_later")
    exploded_sales = (
        sales.dropna(subset="close_date")
        .withColumn("months_later", explode(sequence(lit(0), lit(span_months - 1))))
        .select(
            COUNTY,
            (month_number("close_date") + month_offset).alias("month"),
            month_offset,
            *ROLLING_MEDIAN_FIELDS,
        )
    )
    counts = [
        count_if(month_offset == 0).alias("month_records"),
        count("*").alias("span_records"),
    ]
    rolling_stats = exact_medians(
        exploded_sales,
        ROLLING_MEDIAN_FIELDS,
        [COUNTY, "month"],
        aggregates=counts,
        row_bound=row_bound,
    )
    return rolling_stats.filter(col("month_records") > 0).select(
        COUNTY,
        month_label("month").alias("yr_mo"),
        "month_records",
        "span_records",
        *[
            col(f"median_{name}").alias(f"rolling_median_{name}")
            for name in ROLLING_MEDIAN_FIELDS
        ],
    )


def compute_rate_sensitivity(
    sales: DataFrame, rates: DataFrame, row_bound: int | None = None
) -> DataFrame:
    """Correlate the monthly mortgage rate with monthly sales count and median price per sq ft, per county."""
    monthly_stats = exact_medians(
        sales.select(COUNTY, "yr_mo", "price_per_sq_ft"),
        ["price_per_sq_ft"],
        [COUNTY, "yr_mo"],
        aggregates=[count("*").alias("sold_records")],
        row_bound=row_bound,
    )
    observations = _join_monthly_rates(monthly_stats, rates).dropna(
        subset=["median_price_per_sq_ft", RATE]
    )

    def correlation_with_rate(metric: str) -> Column:
        is_defined = (
            (count("*") >= MIN_CORRELATION_MONTHS)
            & (F.min(metric) < F.max(metric))
            & (F.min(RATE) < F.max(RATE))
        )
        # Spark's corr raises on a constant series in ANSI mode, even behind a guard.
        pearson = try_divide(
            covar_pop(metric, RATE), stddev_pop(metric) * stddev_pop(RATE)
        )
        return when(is_defined, round_half_even(pearson, 6))

    return observations.groupBy(COUNTY).agg(
        count("*").alias("month_count"),
        correlation_with_rate("sold_records").alias("sales_rate_correlation"),
        correlation_with_rate("median_price_per_sq_ft").alias("price_rate_correlation"),
    )


def _join_monthly_rates(monthly_stats: DataFrame, rates: DataFrame) -> DataFrame:
    """Left join the monthly rates on ``yr_mo``, broadcasting them as they have at most 7,008 rows."""
    return monthly_stats.join(
        broadcast(rates.withColumnRenamed(RATE_MONTH, "yr_mo")), "yr_mo", "left"
    )
