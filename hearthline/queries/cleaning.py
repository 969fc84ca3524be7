"""Queries for data quality flags, validation rules and the cleaning stage on the loaded sold records."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.operators import cleaning
from hearthline.operators.districts import with_district
from hearthline.operators.rates import with_monthly_rate
from hearthline.operators.residential import residential
from hearthline.operators.shaping import cast_columns
from hearthline.plans.clean import run_clean
from hearthline.plans.datasets import CLEANED, RATED
from hearthline.plans.upkeep import REJECTED_SALES, quarantine_sales
from hearthline.queries.inputs import (
    load_districts,
    load_rates,
    load_sales,
    load_raw_sold_records,
)
from hearthline.schema import DATE_COLUMNS, NUMBER_COLUMNS, RATE, RATE_MONTH, SOLD
from hearthline.settings import new_work_dir
from hearthline.sources.tables import read_table


def timeline_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold record's listing, contract and close dates, with flags for out-of-order dates."""
    flagged_df = cleaning.with_timeline_flags(
        cast_columns(read_table(spark, data_dir, "sold_records"))
    )
    date_columns = ["listing_contract_date", "purchase_contract_date", "close_date"]
    return flagged_df.select("row_id", *date_columns, *cleaning.TIMELINE_FLAGS)


def coordinate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold record's coordinates, with flags for missing, zero, wrong-sign or out-of-region values."""
    flagged_df = cleaning.with_coordinate_flags(
        cast_columns(read_table(spark, data_dir, "sold_records"))
    )
    return flagged_df.select(
        "row_id", "latitude", "longitude", *cleaning.COORDINATE_FLAGS
    )


def repairable_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned sales with swapped or wrong-sign coordinates, and the district they match once repaired."""
    repaired_df = cleaning.repair_coordinates(load_sales(spark, data_dir))
    with_district_df = with_district(repaired_df, load_districts(spark, data_dir))
    return with_district_df.select(
        "row_id", "listing_key", "slip", "latitude", "longitude", "district_name"
    )


def quality_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Residential sales with each timeline and coordinate flag."""
    sales_df = cast_columns(residential(read_table(spark, data_dir, "sold_records")))
    return cleaning.flag_summary(cleaning.with_quality_flags(sales_df))


def cleaning_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Residential sales removed by each validation rule, with the dataset's shape before and after."""
    return cleaning.rule_summary(
        cast_columns(
            residential(read_table(spark, data_dir, "sold_records", as_stored=True))
        )
    )


def typed_null_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and remaining null count of each date and numeric column in the cleaned sales."""
    return cleaning.null_summary(
        with_monthly_rate(load_sales(spark, data_dir), load_rates(spark, data_dir))
    )


def quarantine_invalid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the sales that fail validation, and return the rules each one violates."""
    sold_df = read_table(spark, data_dir, "sold_records", as_stored=True)
    rejected_df = quarantine_sales(
        sold_df, new_work_dir(spark, "quarantine")
    ).read_table(REJECTED_SALES)
    return rejected_df.select(
        "row_id", "extract_month", "listing_key", "broken_rules", "rule_count"
    )


def clean_sold_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning stage on the loaded sales, including those without a rate, and return the typed result."""
    work_dir = new_work_dir(spark, "clean")
    sales_df = residential(load_raw_sold_records(spark, data_dir))
    RATED[SOLD].publish(
        with_monthly_rate(sales_df, load_rates(spark, data_dir)), work_dir
    )
    cleaned_df = run_clean(spark, work_dir).read_table(CLEANED.name)
    flag_columns = [*cleaning.TIMELINE_FLAGS, *cleaning.COORDINATE_FLAGS]
    return cleaned_df.select(
        "row_id",
        "listing_key",
        *DATE_COLUMNS,
        *NUMBER_COLUMNS,
        RATE_MONTH,
        RATE,
        *flag_columns
    )
