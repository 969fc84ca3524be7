"""Analyses of listings and sales: supply and demand, conversion, time to sale, reconciliation and price cuts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat_ws,
    count_if,
    desc,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    product,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from hearthline.functions.arithmetic import guarded_ratio, non_null_percent, percent
from hearthline.functions.dates import (
    days_between,
    month_key,
    month_label,
    month_number,
    parse_month_number,
    timestamp_literal,
)
from hearthline.operators.residential import residential
from hearthline.operators.shaping import (
    filter_without_pushdown,
    filter_not_null,
    cast_columns,
)
from hearthline.scaling.joins import disable_broadcast
from hearthline.scaling.ordering import latest_per_key
from hearthline.scaling.quantiles import exact_medians
from hearthline.schema import COUNTY, DATE_COLUMNS, data_columns

OPEN_STATUSES = ("Active", "Pending")
CLOSED_STATUS = "Closed"


def current_listings(listing_records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each listing's latest record, with its county and ``columns`` cast to their types.

    A listing is dropped if that record is not Residential or has no listing date.
    """
    keyed_records = listing_records.dropna(subset="listing_key").select(
        "listing_key",
        "row_id",
        "property_type",
        COUNTY,
        "listing_contract_date",
        *columns
    )
    latest = cast_columns(residential(latest_per_key(keyed_records, ["listing_key"])))
    return filter_not_null(latest, ["listing_contract_date"])


def compute_supply_and_demand(
    listing_records: DataFrame, sales: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Compute new listings, closed sales and open inventory for every county and every month of the period.

    A listing enters the inventory in the month it is listed and, unless it is still open, leaves in the
    month of its status change. The inventory is a running sum of those events, which avoids exploding
    listings to one row per month.
    """
    start_month = parse_month_number(first_month)
    end_month = parse_month_number(last_month)
    listing_month = month_number("listing_contract_date")
    off_market_month = when(
        col("standard_status").isin(*OPEN_STATUSES), None
    ).otherwise(greatest(listing_month, month_number("contract_status_change_date")))

    def build_event(
        month: Column, listed: int = 0, delisted: int = 0, sold: int = 0
    ) -> Column:
        # Clamp out-of-range months to one month before or after the period. A null month (no event) maps to after.
        clamped_month = greatest(least(month, lit(end_month + 1)), lit(start_month - 1))
        counts = {"listed": listed, "left": delisted, "sold": sold}
        return struct(
            clamped_month.alias("month"),
            *[lit(count).alias(name) for name, count in counts.items()]
        )

    def sum_events(df: DataFrame) -> DataFrame:
        return df.groupBy(COUNTY, "month").agg(
            *[F.sum(name).alias(name) for name in ("listed", "left", "sold")]
        )

    listings = current_listings(
        listing_records, ["standard_status", "contract_status_change_date"]
    )
    listing_events = inline(
        array(
            build_event(listing_month, listed=1),
            build_event(off_market_month, delisted=1),
        )
    )
    sale_events = inline(array(build_event(month_number("close_date"), sold=1)))
    events = listings.select(COUNTY, listing_events).union(
        filter_not_null(sales, ["close_date"]).select(COUNTY, sale_events)
    )
    empty_months = transform(
        sequence(lit(start_month), lit(end_month)), lambda month: build_event(month)
    )
    with_empty_months = array_append(
        empty_months, struct("month", "listed", "left", "sold")
    )
    monthly_totals = sum_events(
        sum_events(events).select(COUNTY, inline(with_empty_months))
    )
    inventory = F.sum(col("listed") - col("left")).over(
        Window.partitionBy(COUNTY).orderBy("month")
    )
    return (
        monthly_totals.withColumn("open_listings", inventory)
        .filter(col("month").between(start_month, end_month))
        .select(
            COUNTY,
            month_label("month").alias("year_month"),
            col("listed").alias("new_listings"),
            col("sold").alias("closed_sales"),
            "open_listings",
            try_divide("open_listings", "sold").alias("months_of_supply"),
        )
    )


def compute_listing_conversion(
    listing_records: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute the conversion rate, median days to close and median close-to-ask ratio per county and listing month.

    Both sides are deduplicated on the join key first, so duplicates neither inflate counts nor skew the join.
    """
    keyed_sales = sales.dropna(subset="listing_key").select(
        "listing_key", "row_id", "close_date", "close_price"
    )
    latest_sales = latest_per_key(keyed_sales, ["listing_key"]).withColumnRenamed(
        "row_id", "sale"
    )
    outcomes = (
        current_listings(listing_records, ["original_list_price"])
        .join(disable_broadcast(latest_sales), "listing_key", "left")
        .select(
            COUNTY,
            month_key("listing_contract_date").alias("listing_month"),
            "sale",
            days_between("listing_contract_date", "close_date").alias("days_to_close"),
            guarded_ratio("close_price", "original_list_price").alias("close_to_ask"),
        )
    )
    counts = [
        F.count("*").alias("listing_count"),
        F.count("sale").alias("sold_count"),
        non_null_percent("sale").alias("conversion_percent"),
    ]
    return exact_medians(
        outcomes,
        ["days_to_close", "close_to_ask"],
        [COUNTY, "listing_month"],
        aggregates=counts,
    )


def compute_survival_curves(listing_records: DataFrame, as_of: str) -> DataFrame:
    """Estimate the share of listings still unsold, per county and age in days at sale (Kaplan and Meier, 1958).

    A listing that was withdrawn, or is still open on ``as_of``, is right-censored: it is at risk for as long as it was
    on the market. Listings are pre-aggregated by age, so a county's window partition has a row per day, not per listing.
    """
    status = col("standard_status")
    status_change_date = col("contract_status_change_date")
    end_date = when(status.isin(*OPEN_STATUSES), timestamp_literal(as_of)).otherwise(
        status_change_date
    )
    listings = current_listings(
        listing_records, ["standard_status", "contract_status_change_date"]
    )
    with_age = listings.withColumn(
        "age_days", days_between("listing_contract_date", end_date)
    )
    counts_by_age = (
        filter_without_pushdown(with_age, col("age_days") >= 0)
        .groupBy(COUNTY, "age_days")
        .agg(
            F.count("*").alias("leaving"),
            count_if(status == CLOSED_STATUS).alias("sold_count"),
        )
    )
    county_window = Window.partitionBy(COUNTY)
    at_risk = (
        F.sum("leaving").over(county_window.orderBy(desc("age_days"))).alias("at_risk")
    )
    unsold_share = product(1 - col("sold_count") / col("at_risk")).over(
        county_window.orderBy("age_days")
    )
    event_table = counts_by_age.select(
        COUNTY, "age_days", at_risk, "sold_count"
    ).filter("sold_count > 0")
    return event_table.withColumn("unsold_share", unsold_share)


def reconcile_feeds(listing_records: DataFrame, sold_records: DataFrame) -> DataFrame:
    """Compare each listing key's latest records in both feeds, returning a ``finding`` and the ``differing_fields``.

    Numbers are compared by value, dates by day and text exactly; a null or unparseable value is never a mismatch.
    Both sides are deduplicated on the join key first, so duplicates neither inflate counts nor skew the join.
    """
    common_cols = sorted(
        set(data_columns(listing_records))
        & set(data_columns(sold_records)) - {"listing_key"}
    )

    def get_latest_as_struct(
        records: DataFrame, struct_name: str, *extra_cols: str
    ) -> DataFrame:
        keyed_records = records.dropna(subset="listing_key").select(
            "listing_key", "row_id", *extra_cols, *common_cols
        )
        compared_cols = [
            col(field).cast("date").alias(field) if field in DATE_COLUMNS else field
            for field in common_cols
        ]
        typed_records = cast_columns(latest_per_key(keyed_records, ["listing_key"]))
        return typed_records.select(
            "listing_key",
            struct("row_id", *extra_cols, *compared_cols).alias(struct_name),
        )

    listings = get_latest_as_struct(listing_records, "listing", "standard_status")
    sales = get_latest_as_struct(sold_records, "sale")
    is_closed = col("listing.standard_status") == CLOSED_STATUS
    finding = (
        when(isnull("listing"), "sale_without_listing")
        .when(
            isnull("sale"), when(is_closed, "closed_without_sale").otherwise("unsold")
        )
        .otherwise(when(is_closed, "matched").otherwise("sold_not_closed"))
    )
    differing_fields = concat_ws(
        ",",
        *[
            when(col("listing")[field] != col("sale")[field], field)
            for field in common_cols
        ]
    )
    return listings.join(sales, "listing_key", "full").select(
        "listing_key",
        col("listing.row_id").alias("listing_row_id"),
        col("sale.row_id").alias("sold_row_id"),
        finding.alias("finding"),
        when(isnotnull("listing") & isnotnull("sale"), differing_fields).alias(
            "differing_fields"
        ),
    )


def summarize_price_changes(history: DataFrame) -> DataFrame:
    """Count list price cuts and increases, and compute the median cut, per extract month of a status history."""
    change = col("price_change")
    price = col("list_price")
    changes = history.filter((change != 0) & (price > 0) & (price - change > 0)).select(
        col("from_month").alias("extract_month"),
        when(change < 0, -change).alias("cut_dollars"),
        when(change < 0, percent(-change, price - change)).alias("cut_percent"),
    )
    counts = [
        F.count("cut_dollars").alias("price_cuts"),
        count_if(isnull("cut_dollars")).alias("price_raises"),
    ]
    return exact_medians(
        changes, ["cut_dollars", "cut_percent"], ["extract_month"], aggregates=counts
    )
