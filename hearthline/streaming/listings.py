"""Streaming jobs for raw listing records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from hearthline.functions.coordinates import usable_coordinates
from hearthline.operators.districts import with_district
from hearthline.operators.residential import residential
from hearthline.operators.shaping import cast_columns
from hearthline.scaling.ordering import latest_per_key
from hearthline.streaming.sinks import StreamOutput, upsert_aggregates, upsert_rows


def track_current_listings(
    listing_records: DataFrame, output_dir: str, interval: str | None = None
) -> StreamOutput:
    """Upsert each listing's latest status and price, record count and highest price.

    The output table serves as the state, so listings are not duplicated in a state store.
    """
    updates_df = cast_columns(listing_records.dropna(subset="listing_key")).select(
        "listing_key",
        "row_id",
        "extract_month",
        "standard_status",
        "list_price",
        lit(1).cast("long").alias("record_count"),
        col("list_price").alias("highest_list_price"),
    )

    def merge_updates(df: DataFrame) -> DataFrame:
        return latest_per_key(
            df,
            ["listing_key"],
            record_count=F.sum("record_count"),
            highest_list_price=F.max("highest_list_price"),
        )

    return upsert_rows(updates_df, merge_updates, output_dir, interval)


def aggregate_by_district(
    listing_records: DataFrame,
    districts_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamOutput:
    """Upsert the count and mean list price of Residential listings per district (null for unmatched listings)."""
    enriched_df = with_district(
        cast_columns(residential(listing_records)), districts_df
    )
    aggregates_df = enriched_df.groupBy("district_name").agg(
        count("*").alias("listing_rows"),
        count_if(~usable_coordinates()).alias("unusable_rows"),
        avg(when(col("list_price") > 0, col("list_price"))).alias("mean_list_price"),
    )
    return upsert_aggregates(aggregates_df, ["district_name"], output_dir, interval)
