"""Approximate aggregations with known error bounds, and a sample of sales for manual review."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.analytics import sketches
from hearthline.analytics.sampling import stratified_sample
from hearthline.operators.outliers import OUTLIER_FIELDS
from hearthline.operators.residential import is_residential_lenient
from hearthline.operators.shaping import union_by_name, cast_columns
from hearthline.queries.inputs import load_sales_with_metrics, load_sales
from hearthline.schema import COUNTY, NUMBER_COLUMNS
from hearthline.sources.tables import read_table


def approx_numeric_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles for each numeric column of the residential records, within 0.1% rank error."""
    residential_df = read_table(spark, data_dir, "sold_records").filter(
        is_residential_lenient()
    )
    return sketches.estimate_distribution(
        cast_columns(residential_df, (), NUMBER_COLUMNS, currency=True), NUMBER_COLUMNS
    )


def approx_iqr_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate IQR bounds and outlier counts for the outlier fields, price ratio and price per square foot."""
    columns = [*OUTLIER_FIELDS, "price_ratio", "price_per_sq_ft"]
    return sketches.estimate_outlier_thresholds(
        load_sales_with_metrics(spark, data_dir), columns
    )


def approx_segment_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market medians by county and month in a single pass."""
    columns = ["close_price", "price_ratio", "price_per_sq_ft", "days_on_market"]
    return sketches.estimate_medians(
        load_sales_with_metrics(spark, data_dir), columns, [COUNTY, "yr_mo"]
    )


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listing and office counts across the listing and sold records, per county and overall."""
    combined_df = union_by_name(
        read_table(spark, data_dir, name)
        for name in ("listing_records", "sold_records")
    )
    return sketches.estimate_distinct_counts(
        combined_df,
        COUNTY,
        distinct_listings="listing_key",
        distinct_offices="list_office_name",
    )


def county_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1% of each county's cleaned sales (at least one), with weights that sum to the county's row count."""
    sales_df = load_sales(spark, data_dir).select(
        "row_id", "listing_key", COUNTY, "close_price"
    )
    return stratified_sample(sales_df, COUNTY).withColumnRenamed(
        "stratum_rows", "county_rows"
    )
