"""Queries that run a streaming job over all available data in the loaded tables and return its sink's contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthline.operators.shaping import select_or_null, union_by_name
from hearthline.queries.inputs import FIRST_RECENT_MONTH, load_districts, load_rates
from hearthline.schema import RATE
from hearthline.settings import new_work_dir
from hearthline.sources.tables import read_table, stream_table
from hearthline.streaming import listings, sales
from hearthline.streaming.extracts import load_extracts
from hearthline.streaming.matches import match_listings_to_sales


def stream_ingest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Residential records that streaming ingestion appends to the listing and sold tables."""
    lines = stream_table(spark, data_dir, "extract_lines")
    files = read_table(spark, data_dir, "extract_files")
    outputs = load_extracts(lines, files, new_work_dir(spark, "loaded-extracts"))
    columns = [
        "line_id",
        "dataset",
        "extract_month",
        "listing_key",
        "county_or_parish",
        "list_price",
        "close_price",
    ]
    return select_or_null(
        union_by_name(output.drain() for output in outputs.values()), columns
    )


def stream_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every Residential sale from the clean and quarantine tables, with its cleaning outcome."""
    sold_stream = stream_table(spark, data_dir, "sold_records")
    outputs = sales.clean_arrivals(
        sold_stream, load_rates(spark, data_dir), new_work_dir(spark, "clean-arrivals")
    )
    flags = ["negative_timeline_flag", "invalid_coordinates_flag"]
    output_df = union_by_name(output.drain() for output in outputs)
    return output_df.select(
        "row_id",
        "outcome",
        "close_date",
        "close_price",
        RATE,
        "price_per_sq_ft",
        *flags
    )


def stream_county_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running totals of the cleaned sales per county and closing month."""
    sold_stream = stream_table(spark, data_dir, "sold_records")
    return sales.aggregate_by_county_month(
        sold_stream, new_work_dir(spark, "county-totals")
    ).drain()


def stream_distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sold records, deduplicated across deliveries. An amended record counts as a new one."""
    deduped = sales.deduplicate_records(
        stream_table(spark, data_dir, "sold_records"),
        new_work_dir(spark, "distinct-sales"),
    )
    return deduped.drain().select(
        "listing_key", "property_type", "county_or_parish", "close_date", "close_price"
    )


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for sales in recent extracts that fall outside the outlier bounds of earlier extracts."""
    is_recent = col("extract_month") >= FIRST_RECENT_MONTH
    sold_stream = stream_table(spark, data_dir, "sold_records").filter(is_recent)
    history_df = read_table(spark, data_dir, "sold_records").filter(~is_recent)
    return sales.alert_on_outliers(
        sold_stream, history_df, new_work_dir(spark, "alerts")
    ).drain()


def stream_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status and price of each listing."""
    listing_stream = stream_table(spark, data_dir, "listing_records")
    return listings.track_current_listings(
        listing_stream, new_work_dir(spark, "current-listings")
    ).drain()


def stream_district_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts and mean list prices of the Residential listings per school district."""
    listing_stream = stream_table(spark, data_dir, "listing_records")
    work_dir = new_work_dir(spark, "district-listings")
    return listings.aggregate_by_district(
        listing_stream, load_districts(spark, data_dir), work_dir
    ).drain()


def stream_listing_sale_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listing record to every sale of that listing within a year."""
    streams = [
        stream_table(spark, data_dir, name)
        for name in ("listing_records", "sold_records")
    ]
    return match_listings_to_sales(*streams, new_work_dir(spark, "matches")).drain()
