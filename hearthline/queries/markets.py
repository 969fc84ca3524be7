"""Market reports by geography, segment and time period."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.analytics import inventory, price_indexes, segments, trends
from hearthline.analytics.comparables import value_by_comparables
from hearthline.analytics.deliveries import build_status_history
from hearthline.analytics.hotspots import find_hotspots
from hearthline.analytics.segments import MARKET_MEDIAN_FIELDS
from hearthline.operators.outliers import remove_outliers
from hearthline.operators.residential import residential
from hearthline.queries.inputs import (
    DAY_AFTER_LAST_MONTH,
    FIRST_MONTH,
    LAST_MONTH,
    load_analysis_set,
    load_enriched_sales,
    load_sales_with_metrics,
    load_rates,
    load_sales,
)
from hearthline.schema import COUNTY
from hearthline.sources.tables import read_table


def district_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare school districts by price, days on market and price premium over the surrounding county."""
    sales_df, row_count = remove_outliers(
        load_enriched_sales(spark, data_dir),
        ["district_name", COUNTY, *MARKET_MEDIAN_FIELDS],
    )
    return segments.summarize_district_markets(sales_df, row_count)


def market_segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute medians by county, property subtype and year, with subtotals and a grand total."""
    sales_df, row_count = load_analysis_set(
        spark, data_dir, [*segments.ROLLUP_LEVELS, *segments.ROLLUP_MEDIAN_FIELDS]
    )
    return segments.rollup_segments(sales_df, row_bound=row_count)


def top_offices_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's top ten listing offices by sales count, with their volume and market share."""
    return segments.rank_top_offices(load_sales(spark, data_dir))


def monthly_market_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales, prices, price changes and days on market alongside the mortgage rate."""
    sales_df, row_count = load_analysis_set(
        spark, data_dir, ["close_date", *MARKET_MEDIAN_FIELDS]
    )
    return trends.compute_monthly_trend(
        sales_df, load_rates(spark, data_dir), row_count
    )


def rolling_county_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-month rolling median prices, which smooth out noise in low-volume counties."""
    sales_df, row_count = load_analysis_set(
        spark, data_dir, [COUNTY, "close_date", *trends.ROLLING_MEDIAN_FIELDS]
    )
    return trends.compute_rolling_medians(sales_df, row_bound=row_count)


def county_rate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each county's monthly sales and prices to the mortgage rate."""
    sales_df, row_count = load_analysis_set(
        spark, data_dir, [COUNTY, "yr_mo", "price_per_sq_ft"]
    )
    return trends.compute_rate_sensitivity(
        sales_df, load_rates(spark, data_dir), row_count
    )


def county_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare new listings and open inventory with closed sales, by county and month."""
    listings_df = read_table(spark, data_dir, "listing_records")
    return inventory.compute_supply_and_demand(
        listings_df, load_sales(spark, data_dir), FIRST_MONTH, LAST_MONTH
    )


def listing_to_sale_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number sold, time to sale and sale-to-list price ratio for each monthly listing cohort."""
    return inventory.compute_listing_conversion(
        read_table(spark, data_dir, "listing_records"), load_sales(spark, data_dir)
    )


def listing_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-to-sale survival curves by county, including open and withdrawn listings."""
    return inventory.compute_survival_curves(
        read_table(spark, data_dir, "listing_records"), DAY_AFTER_LAST_MONTH
    )


def monthly_price_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and size of Residential list price cuts per extract, a leading indicator of a slowdown."""
    return inventory.summarize_price_changes(
        build_status_history(
            residential(read_table(spark, data_dir, "listing_records"))
        )
    )


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sale's value from the five nearest sales within 1,600 metres in the preceding 180 days."""
    return value_by_comparables(load_sales_with_metrics(spark, data_dir))


def sale_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group grid cells with a high sales density into contiguous hotspots."""
    return find_hotspots(load_sales(spark, data_dir))


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index that controls for changes in the mix of cities."""
    return price_indexes.compute_mix_adjusted_index(
        load_sales_with_metrics(spark, data_dir)
    )


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly price index from homes that sold more than once."""
    return price_indexes.compute_repeat_sales_index(
        load_sales(spark, data_dir), FIRST_MONTH, LAST_MONTH
    )
