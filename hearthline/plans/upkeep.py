"""Jobs that incrementally update stored sales between full runs, and export records for the data provider."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hearthline.operators.cleaning import drop_contact_columns, rejected_sales
from hearthline.operators.residential import residential
from hearthline.plans.outputs import side_by_side
from hearthline.scaling.ordering import latest_per_key
from hearthline.schema import SOLD
from hearthline.sources.extracts import (
    DEFAULT_FEED,
    Extract,
    FeedConfig,
    find_extracts,
    read_extracts,
)
from hearthline.storage.batch_table import BatchTable
from hearthline.storage.monthly_table import MonthlyTable
from hearthline.storage.releases import Release, new_release

EXPORTED_SALES = "sales"
REJECTED_SALES = "rejected_sales"


def sync_sold_months(
    table: MonthlyTable, extract_dir: str, feed: FeedConfig = DEFAULT_FEED
) -> list[str]:
    """Load the Residential sales for each month whose selected file is new or changed, and return those months.

    A regular extract replaces a previously loaded fallback file. Unchanged months are neither read nor
    written, so a repeated call is a no-op.
    """
    loaded_fingerprints = table.sources()
    extracts = find_extracts(table.spark, extract_dir, SOLD, feed)
    changed = [
        extract
        for extract in extracts
        if loaded_fingerprints.get(extract.month) != _fingerprint(extract)
    ]
    if changed:
        sales_df = residential(read_extracts(table.spark, changed))
        table.replace_months(
            sales_df, {extract.month: _fingerprint(extract) for extract in changed}
        )
    return [extract.month for extract in changed]


def _fingerprint(extract: Extract) -> dict:
    part_metadata = [
        (part.name, part.status.size, part.status.modified_ms)
        for part in extract.csv.parts
    ]
    return {
        "file_name": extract.file_name,
        "parts": hashlib.sha256(repr(part_metadata).encode()).hexdigest(),
    }


@dataclass(frozen=True)
class CurrentSalesTable:
    """A persisted table of the latest record per sale, with a separate table for records with a null key.

    The record with the highest ``row_id`` is kept regardless of arrival order. Merges are therefore
    order-independent and idempotent, and an interrupted merge can safely be retried.
    """

    spark: SparkSession
    location: str

    @property
    def keyed(self) -> BatchTable:
        """One row per ``listing_key``, with the ``first_extract_month`` in which the key was seen."""
        return BatchTable(self.spark, f"{self.location}/keyed", _get_latest_records)

    @property
    def keyless(self) -> BatchTable:
        """Records with a null ``listing_key``, deduplicated by ``row_id``."""
        return BatchTable(
            self.spark,
            f"{self.location}/keyless",
            lambda df: df.dropDuplicates(["row_id"]),
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch of sold records by ``listing_key``."""
        has_key = col("listing_key").isNotNull()
        keyed_df = batch_df.filter(has_key).withColumn(
            "first_extract_month", col("extract_month")
        )
        side_by_side(
            self.spark,
            lambda: self.keyed.merge(keyed_df),
            lambda: self.keyless.merge(batch_df.filter(~has_key)),
        )


def _get_latest_records(records: DataFrame) -> DataFrame:
    return latest_per_key(
        records, ["listing_key"], first_extract_month=F.min("first_extract_month")
    )


def export_sales(sold_df: DataFrame, output_dir: str) -> Release:
    """Publish the records without contact columns to ``<output_dir>/sales.csv``, replacing any previous export."""
    with new_release(sold_df.sparkSession, output_dir) as release:
        release.write_csv(EXPORTED_SALES, drop_contact_columns(sold_df))
    return release


def quarantine_sales(sold_df: DataFrame, output_dir: str) -> Release:
    """Publish the Residential records that fail validation, with their raw values and rejection reasons."""
    with new_release(sold_df.sparkSession, output_dir) as release:
        rejected_df = release.write_table(
            REJECTED_SALES, rejected_sales(residential(sold_df))
        )
        release.write_csv(REJECTED_SALES, rejected_df)
    return release
