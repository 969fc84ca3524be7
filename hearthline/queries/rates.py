"""Queries that aggregate mortgage rates and join them to sales and listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hearthline.analytics.payments import monthly_payment, join_rate_as_of
from hearthline.operators.rates import (
    RATE_DATE_COLUMNS,
    monthly_rates,
    unmatched_months,
    with_monthly_rate,
)
from hearthline.operators.residential import residential
from hearthline.operators.shaping import union_by_name
from hearthline.queries.inputs import load_rates, load_sales
from hearthline.sources.tables import read_table


def monthly_mortgage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the weekly 30-year mortgage rate by calendar month."""
    return monthly_rates(read_table(spark, data_dir, "weekly_rates", as_stored=True))


def attach_monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each Residential sale and listing to the mortgage rate for its closing or listing month."""
    combined_df = union_by_name(
        residential(read_table(spark, data_dir, f"{dataset}_records")).select(
            lit(dataset).alias("dataset"),
            "row_id",
            "listing_key",
            col(date_column).alias("rate_date"),
        )
        for dataset, date_column in RATE_DATE_COLUMNS.items()
    )
    return with_monthly_rate(combined_df, load_rates(spark, data_dir), "rate_date")


def unmatched_rate_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months, per dataset, that have no matching rate and would fail the rate quality gate."""
    return unmatched_months(attach_monthly_rates(spark, data_dir), ["dataset"])


def contract_rate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's monthly mortgage payment using the weekly rate as of the purchase contract date."""
    with_rate_df = join_rate_as_of(
        load_sales(spark, data_dir), read_table(spark, data_dir, "weekly_rates")
    )
    payment = monthly_payment(col("close_price"), col("weekly_rate"))
    return with_rate_df.select(
        "row_id", "rate_date", "weekly_rate", payment.alias("monthly_payment")
    )
