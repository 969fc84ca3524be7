"""Market comparisons by school district, hierarchical segment and listing office."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from hearthline.functions.arithmetic import percent
from hearthline.functions.text import normalize_text, null_if_empty
from hearthline.scaling.checkpoints import checkpoint
from hearthline.scaling.joins import join_on, join_dimension
from hearthline.scaling.ordering import top_n_per_key
from hearthline.scaling.quantiles import exact_medians
from hearthline.schema import COUNTY

MARKET_MEDIAN_FIELDS = (
    "close_price",
    "price_per_sq_ft",
    "price_ratio",
    "days_on_market",
)
ROLLUP_LEVELS = (COUNTY, "property_sub_type", "close_year")
ROLLUP_MEDIAN_FIELDS = ("close_price", "price_per_sq_ft", "days_on_market")


def summarize_district_markets(
    sales: DataFrame, row_bound: int | None = None
) -> DataFrame:
    """Compute market medians per ``district_name``, including the premium over the county's median price per sq ft."""
    county_medians = exact_medians(
        sales.dropna(subset=COUNTY), ["price_per_sq_ft"], [COUNTY], row_bound=row_bound
    )
    sales_with_premium = join_dimension(sales, county_medians, [COUNTY]).select(
        "district_name",
        COUNTY,
        *MARKET_MEDIAN_FIELDS,
        try_divide("price_per_sq_ft", "median_price_per_sq_ft").alias("county_premium"),
    )
    counts = [
        F.count("*").alias("sold_records"),
        count_distinct(COUNTY).alias("counties"),
    ]
    return exact_medians(
        sales_with_premium,
        [*MARKET_MEDIAN_FIELDS, "county_premium"],
        ["district_name"],
        aggregates=counts,
        row_bound=row_bound,
    )


def rollup_segments(
    sales: DataFrame,
    levels: Sequence[str] = ROLLUP_LEVELS,
    fields: Sequence[str] = ROLLUP_MEDIAN_FIELDS,
    row_bound: int | None = None,
) -> DataFrame:
    """Roll up exact medians over ``levels``. ``segment_depth`` distinguishes subtotals from null grouping keys."""
    depth = col("segment_depth")
    exploded_sales = sales.withColumn(
        "segment_depth", explode(sequence(lit(0), lit(len(levels))))
    ).select(
        depth.cast("long"),
        *[
            when(depth > index, col(level)).alias(level)
            for index, level in enumerate(levels)
        ],
        *fields,
    )
    counts = [F.count("*").alias("sold_records")]
    return exact_medians(
        exploded_sales,
        fields,
        ["segment_depth", *levels],
        aggregates=counts,
        row_bound=row_bound,
    )


def rank_top_offices(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` listing offices per county by number of sales, with their share of county sales."""
    # Pre-aggregate by raw name so that normalisation runs once per spelling instead of once per sale.
    raw_name_totals = sales.groupBy(COUNTY, "list_office_name").agg(
        F.count("*").alias("sold_records"), F.sum("close_price").alias("dollar_volume")
    )
    office_totals = checkpoint(
        raw_name_totals.groupBy(
            COUNTY, null_if_empty(normalize_text("list_office_name")).alias("office")
        ).agg(
            F.sum("sold_records").alias("sold_records"),
            F.sum("dollar_volume").alias("dollar_volume"),
        )
    )
    county_totals = office_totals.groupBy(COUNTY).agg(
        F.sum("sold_records").alias("county_records")
    )
    top_offices = top_n_per_key(
        office_totals.dropna(subset="office"),
        [COUNTY],
        [desc("sold_records"), "office"],
        count,
        "office_rank",
    )
    return join_on(top_offices, county_totals, [COUNTY]).select(
        COUNTY,
        "office_rank",
        "office",
        "sold_records",
        "dollar_volume",
        percent("sold_records", "county_records").alias("share_percent"),
    )
