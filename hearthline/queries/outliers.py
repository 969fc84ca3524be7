"""Queries that detect outliers in the cleaned sales and remove them to build the analysis set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthline.operators import outliers
from hearthline.operators.cleaning import cleaned_sales, with_quality_flags
from hearthline.operators.districts import with_district
from hearthline.operators.outliers import OUTLIER_FIELDS
from hearthline.operators.rates import with_monthly_rate
from hearthline.plans.datasets import ENRICHED, FLAGGED
from hearthline.plans.outliers import run_outliers
from hearthline.queries.inputs import (
    load_analysis_set,
    load_districts,
    load_rates,
    load_sales,
    load_raw_sold_records,
)
from hearthline.scaling.checkpoints import snapshot
from hearthline.schema import RATE
from hearthline.settings import new_work_dir

_FLAG_COLUMNS = [*map(outliers.flag_name, OUTLIER_FIELDS), outliers.ANY_OUTLIER]


def iqr_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, IQR bounds and outlier counts for price, area and days on market."""
    sales_df, row_count = snapshot(load_sales(spark, data_dir).select(*OUTLIER_FIELDS))
    return outliers.threshold_summary(
        sales_df, outliers.compute_fences(sales_df, row_bound=row_count)
    )


def outlier_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sales count and median price, area and days on market before and after outlier removal."""
    sales_df, row_count = snapshot(load_sales(spark, data_dir).select(*OUTLIER_FIELDS))
    return outliers.before_and_after(
        sales_df,
        outliers.compute_fences(sales_df, row_bound=row_count),
        row_bound=row_count,
    )


def flag_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the outlier stage on the cleaned sales and return each sale's outlier flags."""
    work_dir = new_work_dir(spark, "outliers")
    ENRICHED.publish(
        with_quality_flags(cleaned_sales(load_raw_sold_records(spark, data_dir))),
        work_dir,
    )
    return (
        run_outliers(spark, work_dir)
        .read_table(FLAGGED.name)
        .select("row_id", *OUTLIER_FIELDS, *_FLAG_COLUMNS)
    )


def county_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers using per-county IQR bounds, so that typical sales in expensive counties are kept."""
    sales_df = load_sales(spark, data_dir).select(
        "row_id", "county_or_parish", *OUTLIER_FIELDS
    )
    return outliers.with_segment_outlier_flags(sales_df, "county_or_parish").select(
        "row_id",
        "county_or_parish",
        *_FLAG_COLUMNS,
        col("close_price_lower").alias("price_lower_bound"),
        col("close_price_upper").alias("price_upper_bound"),
    )


def iterated_iqr_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the IQR bounds narrow as the outlier filter is reapplied until it removes no more rows."""
    return outliers.trim_until_stable(load_sales(spark, data_dir))


def analysis_ready_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid Residential sales, excluding outliers, with their metrics, mortgage rate and district."""
    columns = [
        "row_id",
        "listing_key",
        "county_or_parish",
        *OUTLIER_FIELDS,
        "yr_mo",
        "price_ratio",
        "price_per_sq_ft",
    ]
    sales_df, _ = load_analysis_set(
        spark, data_dir, [*columns, "close_date", "latitude", "longitude"]
    )
    with_rate_df = with_monthly_rate(sales_df, load_rates(spark, data_dir))
    return with_district(with_rate_df, load_districts(spark, data_dir)).select(
        *columns, RATE, "district_name"
    )
