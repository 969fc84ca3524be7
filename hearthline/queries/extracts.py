"""Queries that parse and audit raw extracts before loading, and export the loaded records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthline.operators import extract_audits
from hearthline.plans.upkeep import EXPORTED_SALES, export_sales
from hearthline.queries.inputs import load_raw_sold_records
from hearthline.schema import SOLD
from hearthline.settings import new_work_dir
from hearthline.sources.extracts import find_archived_extracts
from hearthline.sources.tables import read_table


def parse_extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived CSV record using its file's header, and return the fields most often malformed."""
    fields = [
        "listing_key",
        "property_type",
        "list_office_name",
        "unparsed_address",
        "public_remarks",
        "latitude",
        "longitude",
    ]
    lines_df = read_table(spark, data_dir, "extract_lines")
    return extract_audits.parse_lines(
        lines_df, read_table(spark, data_dir, "extract_files"), fields
    )


def check_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each expected extract for a missing file, missing required columns and truncated records."""
    extracts = find_archived_extracts(read_table(spark, data_dir, "extract_files"))
    return extract_audits.audit_extracts(
        read_table(spark, data_dir, "extract_lines"), extracts
    )


def null_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sold column's null rate per monthly file, to detect dropped or no longer populated columns."""
    extracts = find_archived_extracts(
        read_table(spark, data_dir, "extract_files"), [SOLD]
    )
    return extract_audits.null_drift(
        read_table(spark, data_dir, "extract_lines"), extracts
    )


def export_sold_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sales as CSV, overwrite that export, and read it back as a downstream consumer would."""
    sold_df = load_raw_sold_records(spark, data_dir)
    output_dir = new_work_dir(spark, "export")
    export_sales(sold_df, output_dir)
    latest_release = export_sales(sold_df, output_dir)
    return latest_release.read_csv(EXPORTED_SALES).select(
        col("row_id").cast("long"),
        "listing_key",
        "property_type",
        "county_or_parish",
        "close_price",
        "list_office_name",
        "public_remarks",
    )
