"""Price, calendar and timeline metrics for typed sales, and reports on enriched sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    count_distinct,
    desc,
    month,
    year,
)

from hearthline.functions.arithmetic import (
    guarded_ratio,
    non_null_percent,
    round_half_even,
)
from hearthline.functions.dates import days_between, month_key
from hearthline.operators.shaping import build_report, filter_not_null
from hearthline.scaling.ordering import with_row_number
from hearthline.scaling.quantiles import exact_medians
from hearthline.schema import load_order_column

METRIC_COLUMNS = (
    "price_ratio",
    "close_to_original_list_ratio",
    "price_per_sq_ft",
    "close_year",
    "close_month",
    "yr_mo",
    "listing_to_contract_days",
    "contract_to_close_days",
)
ENGINEERED_COLUMNS = (*METRIC_COLUMNS, "district_name")
# Input columns required by the metrics, the district lookup and the reports.
SOURCE_COLUMNS = (
    "listing_key",
    "county_or_parish",
    "close_date",
    "close_price",
    "original_list_price",
    "living_area",
    "days_on_market",
    "purchase_contract_date",
    "listing_contract_date",
    "latitude",
    "longitude",
)
SUMMARY_MEDIANS = (
    "close_price",
    "original_list_price",
    "price_ratio",
    "price_per_sq_ft",
    "days_on_market",
    "listing_to_contract_days",
    "contract_to_close_days",
)


def with_market_metrics(sales: DataFrame) -> DataFrame:
    """Append the :data:`METRIC_COLUMNS`. Negative durations are kept because the timeline flags identify them."""
    price_ratio = guarded_ratio("close_price", "original_list_price")
    return sales.withColumns(
        {
            "price_ratio": price_ratio,
            "close_to_original_list_ratio": price_ratio,
            "price_per_sq_ft": guarded_ratio("close_price", "living_area"),
            "close_year": year("close_date").cast("long"),
            "close_month": month("close_date").cast("long"),
            "yr_mo": month_key("close_date"),
            "listing_to_contract_days": days_between(
                "listing_contract_date", "purchase_contract_date"
            ),
            "contract_to_close_days": days_between(
                "purchase_contract_date", "close_date"
            ),
        }
    )


def complete_sample(enriched_df: DataFrame, limit: int = 25) -> DataFrame:
    """Return the first ``limit`` sales, in load order, with no nulls in the engineered columns."""
    order_column = load_order_column(enriched_df)
    complete_df = filter_not_null(enriched_df, ENGINEERED_COLUMNS)
    return (
        complete_df.select(order_column, *SOURCE_COLUMNS, *ENGINEERED_COLUMNS)
        .orderBy(order_column)
        .limit(limit)
    )


def completeness_summary(
    enriched_df: DataFrame, column_names: Sequence[str] = ENGINEERED_COLUMNS
) -> DataFrame:
    """Report the non-null count and percentage for each of ``column_names``."""
    rows = [
        {
            "metric": name,
            "populated_rows": count(name),
            "populated_percent": non_null_percent(name, 3),
        }
        for name in column_names
    ]
    return build_report(enriched_df, rows)


def segment_summary(
    enriched_df: DataFrame, group_by: str = "county_or_parish"
) -> DataFrame:
    """Report sales count, exact medians and district coverage per group, including null, ranked by count."""
    aggregates = [
        count("*").alias("sold_records"),
        count_distinct("district_name").alias("unified_districts_represented"),
        non_null_percent("district_name", 3).alias("district_match_percent"),
    ]
    projected_df = enriched_df.select(
        *dict.fromkeys([group_by, "district_name", *SUMMARY_MEDIANS])
    )
    segments_df = exact_medians(
        projected_df, SUMMARY_MEDIANS, [group_by], aggregates=aggregates
    ).select(
        group_by,
        "sold_records",
        *[
            round_half_even(f"median_{name}", 3).alias(f"median_{name}")
            for name in SUMMARY_MEDIANS
        ],
        "unified_districts_represented",
        "district_match_percent",
    )
    return with_row_number(
        segments_df, [desc("sold_records"), asc_nulls_last(group_by)], "size_rank"
    )
