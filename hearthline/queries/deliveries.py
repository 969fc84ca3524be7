"""Queries for reconciliation, duplicates, late-arriving data and record linkage on the loaded records."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.analytics import deliveries
from hearthline.analytics.inventory import reconcile_feeds
from hearthline.analytics.linkage import link_homes
from hearthline.queries.inputs import load_districts, load_rates
from hearthline.sources.tables import read_table


def stage_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each monthly extract's rows after every stage, to show where rows are dropped and that none are added."""
    sold_df = read_table(spark, data_dir, "sold_records")
    return deliveries.count_rows_by_stage(
        sold_df, load_rates(spark, data_dir), load_districts(spark, data_dir)
    )


def repeated_listing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate listing keys in the sold records, with the number of distinct versions of each."""
    return deliveries.find_duplicate_keys(
        read_table(spark, data_dir, "sold_records", as_stored=True)
    )


def late_sale_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival lag, in months, of each closing month's sales."""
    return deliveries.compute_arrival_lags(read_table(spark, data_dir, "sold_records"))


def listing_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history of status and price changes from the repeated listing records."""
    return deliveries.build_status_history(
        read_table(spark, data_dir, "listing_records")
    )


def reconcile_listings_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the listing and sold feeds, reporting unmatched records and mismatched values."""
    return reconcile_feeds(
        read_table(spark, data_dir, "listing_records"),
        read_table(spark, data_dir, "sold_records"),
    )


def link_property_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each sold record to a property by matching listing keys, parcels and addresses."""
    return link_homes(read_table(spark, data_dir, "sold_records"))
