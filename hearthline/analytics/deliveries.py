"""Audits of the extracts: duplicate, amended and late-arriving records, and row counts per pipeline stage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    struct,
    when,
)

from hearthline.functions.arithmetic import percent
from hearthline.functions.columns import content_digest, flag
from hearthline.functions.dates import month_label, month_number
from hearthline.functions.parsing import parse_number, parse_timestamp
from hearthline.operators.cleaning import is_invalid
from hearthline.operators.districts import require_same_row_count, with_district
from hearthline.operators.outliers import OUTLIER_FIELDS, compute_fences, is_outlier
from hearthline.operators.rates import with_monthly_rate
from hearthline.operators.residential import is_residential, residential
from hearthline.operators.shaping import filter_not_null, cast_columns
from hearthline.scaling.checkpoints import checkpoint_with_metrics, snapshot
from hearthline.scaling.ordering import split_hot_keys, with_lag_lead
from hearthline.schema import RATE, data_columns


def find_duplicate_keys(sold_records: DataFrame) -> DataFrame:
    """Return the listing keys that were delivered more than once; a ``version_count`` of 1 means exact duplicates.

    Records are compared by digest to avoid shuffling long text columns, and each key is pre-aggregated to its
    distinct versions and months before the final aggregation in a single task.
    """
    deliveries = sold_records.dropna(subset="listing_key").select(
        "listing_key",
        "row_id",
        "extract_month",
        content_digest(data_columns(sold_records)).alias("content"),
        parse_number("close_price").alias("close_price"),
    )
    key_stats = deliveries.groupBy("listing_key").agg(
        count("*").alias("row_count"),
        count_distinct("extract_month").alias("extract_count"),
        count_distinct("content").alias("version_count"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        F.min("close_price").alias("min_close_price"),
        F.max("close_price").alias("max_close_price"),
    )
    return key_stats.filter(col("row_count") > 1)


def compute_arrival_lags(sold_records: DataFrame) -> DataFrame:
    """Count Residential sales by closing month and by the lag in months until they first appeared in an extract."""
    extract_month = col("extract_month")
    delivery_month = when(
        extract_month.rlike(r"^[0-9]{4}(?:0[1-9]|1[0-2])\z"),
        extract_month.substr(1, 4).try_cast("int") * 12
        + extract_month.substr(5, 2).try_cast("int")
        - 1,
    )
    close_month = month_number(parse_timestamp("close_date"))
    arrivals = residential(sold_records).withColumns(
        {"closed": close_month, "delivered": delivery_month}
    )
    # Rows with a null key cannot be deduplicated, so each counts as a separate sale.
    first_arrivals = (
        filter_not_null(arrivals, ["closed", "delivered"])
        .groupBy("listing_key", when(col("listing_key").isNull(), col("row_id")))
        .agg(
            min_by("closed", "row_id").alias("closed"),
            min_by("delivered", "row_id").alias("delivered"),
        )
    )
    lag = (col("delivered") - col("closed")).cast("long").alias("lag_months")
    counts = first_arrivals.groupBy("closed", lag).agg(count("*").alias("sale_count"))
    month_window = Window.partitionBy("closed")
    sales_sum = F.sum("sale_count")
    return counts.select(
        month_label("closed").alias("yr_mo"),
        "lag_months",
        "sale_count",
        percent(
            sales_sum.over(month_window.orderBy("lag_months")),
            sales_sum.over(month_window),
        ).alias("cumulative_percent"),
    )


def build_status_history(listing_records: DataFrame) -> DataFrame:
    """Return one row per listing version (SCD Type 2). A new version starts whenever the status or price changes."""
    key_col, order_col = "listing_key", "row_id"
    records = listing_records.dropna(subset=key_col).select(
        key_col,
        order_col,
        "extract_month",
        "standard_status",
        parse_number("list_price").alias("list_price"),
    )
    tracked_cols = ["standard_status", "list_price"]
    changes = (
        with_lag_lead(
            split_hot_keys(records, key_col, order_col),
            key_col,
            order_col,
            tracked_cols,
        )
        .filter(~col("previous").eqNullSafe(struct(*tracked_cols)))
        .withColumn("price_change", col("list_price") - col("previous.list_price"))
    )
    return with_lag_lead(changes, key_col, order_col, ["extract_month"]).select(
        key_col,
        col("position").alias("version_no"),
        *tracked_cols,
        col("extract_month").alias("from_month"),
        col("following.extract_month").alias("to_month"),
        "price_change",
    )


def count_rows_by_stage(
    sold_records: DataFrame, rates: DataFrame, districts: DataFrame
) -> DataFrame:
    """Count the rows left after each stage, per extract month. Raises if district assignment changes a row count."""
    is_residential_row = col("is_residential")
    is_cleaned = col("is_cleaned")
    records, row_count = snapshot(
        with_monthly_rate(cast_columns(sold_records), rates).select(
            "extract_month",
            flag(is_residential()).alias("is_residential"),
            (flag(is_residential()) & ~is_invalid()).alias("is_cleaned"),
            col(RATE).isNotNull().alias("has_rate"),
            "latitude",
            "longitude",
            *OUTLIER_FIELDS,
        )
    )
    cleaned = records.filter(is_cleaned)
    pre_enrichment_counts = records.groupBy("extract_month").agg(
        count("*").alias("raw_rows"),
        count_if(is_residential_row).alias("residential_rows"),
        count_if(is_residential_row & col("has_rate")).alias("rated_rows"),
        count_if(is_cleaned).alias("cleaned_rows"),
    )
    post_enrichment_counts = (
        with_district(cleaned, districts)
        .groupBy("extract_month")
        .agg(
            count("*").alias("enriched_rows"),
            count("district_name").alias("district_rows"),
            count_if(~is_outlier(compute_fences(cleaned, row_bound=row_count))).alias(
                "analysis_rows"
            ),
        )
    )
    counts_match = col("enriched_rows") == col("cleaned_rows")
    counts, metrics = checkpoint_with_metrics(
        pre_enrichment_counts.join(post_enrichment_counts, "extract_month", "left")
        .fillna(0)
        .withColumn("row_count_kept", counts_match),
        changed=F.max(when(~counts_match, array("cleaned_rows", "enriched_rows"))),
    )
    if metrics["changed"] is not None:
        require_same_row_count(*metrics["changed"])
    return counts
