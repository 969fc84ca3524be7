"""Price indexes that control for changes in the mix of homes sold."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, first, floor, lead, log, max_by, when

from hearthline.analytics.linkage import parcel_key
from hearthline.functions.dates import month_number, parse_month_number
from hearthline.operators.shaping import filter_not_null
from hearthline.scaling.checkpoints import checkpoint
from hearthline.scaling.repeated_medians import MeasuredGroups
from hearthline.sources.literals import create_local_dataframe

MEDIAN_POLISH_ITERATIONS = 5
# A resale outside these multiples of the previous price is excluded as a likely rebuild or data entry error.
LOWEST_RESALE_RATIO = 0.5
HIGHEST_RESALE_RATIO = 2.0


def compute_mix_adjusted_index(
    sales: DataFrame, iterations: int = MEDIAN_POLISH_ITERATIONS
) -> DataFrame:
    """Compute a monthly index from a median polish of log price per square foot by city and month.

    Each iteration sets the city effects, then the month effects, to the median residual of the other factor.
    """
    log_prices = sales.select("city", "yr_mo", log("price_per_sq_ft").alias("value"))
    log_prices = checkpoint(filter_not_null(log_prices, log_prices.columns))
    cities, months = (
        MeasuredGroups.of(log_prices, factor) for factor in ("city", "yr_mo")
    )
    residuals = log_prices.withColumn("rest", col("value"))
    for groups in (cities, months) * iterations:
        effects = groups.medians(residuals, "rest")
        residuals = effects.attach(log_prices).withColumn(
            "rest", col("value") - col("median_rest")
        )
    months = months.sizes.attach(effects.frame).withColumnRenamed(
        "_size", "sold_records"
    )
    # The unpartitioned window is safe: it has one row per month, so at most 7,008 rows.
    cumulative_log_growth = col("median_rest") - first("median_rest").over(
        Window.orderBy("yr_mo")
    )
    return months.select(
        "yr_mo", "sold_records", (100 * exp(cumulative_log_growth)).alias("price_index")
    )


def compute_repeat_sales_index(
    sales: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Compute a quarterly repeat-sales index (Bailey, Muth and Nourse, 1963), with the first quarter as base 100.

    Spark aggregates the resales to a count and a sum per pair of quarters. These are sufficient statistics for the
    least-squares fit, which has one unknown per quarter. The index is null for quarters that no chain of resales
    connects to the first.
    """
    first_quarter = parse_month_number(first_month) // 3
    last_quarter = parse_month_number(last_month) // 3
    quarter_count = last_quarter - first_quarter + 1
    quarter_offset = floor(month_number("close_date") / 3) - first_quarter
    offset_in_period = when(
        quarter_offset.between(0, quarter_count - 1), quarter_offset
    )
    parcel_sales = sales.select(
        "row_id",
        "close_price",
        parcel_key().alias("parcel"),
        offset_in_period.alias("earlier"),
    )
    # Deduplicate to one row per parcel and quarter, which bounds the size of each window partition.
    latest_prices = (
        filter_not_null(parcel_sales, parcel_sales.columns)
        .groupBy("parcel", "earlier")
        .agg(max_by("close_price", "row_id").alias("price"))
    )
    parcel_window = Window.partitionBy("parcel").orderBy("earlier")
    resales = latest_prices.select(
        "earlier",
        lead("earlier").over(parcel_window).alias("later"),
        (lead("price").over(parcel_window) / col("price")).alias("ratio"),
    )
    pair_totals = (
        resales.filter(col("ratio").between(LOWEST_RESALE_RATIO, HIGHEST_RESALE_RATIO))
        .groupBy("earlier", "later")
        .agg(count("*").alias("pairs"), F.sum(log("ratio")).alias("growth"))
    )
    pair_counts, effects = _fit_quarter_effects(pair_totals.collect(), quarter_count)
    rows = [
        (
            f"{quarter // 4}-Q{quarter % 4 + 1}",
            int(pair_count),
            None if math.isnan(effect) else 100 * math.exp(effect),
        )
        for quarter, pair_count, effect in zip(
            range(first_quarter, last_quarter + 1), pair_counts, effects, strict=True
        )
    ]
    return create_local_dataframe(
        sales.sparkSession,
        rows,
        "close_quarter string, pair_count long, price_index double",
    )


def _fit_quarter_effects(
    pair_totals: Sequence[Row], quarter_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the normal equations and return each quarter's pair count and effect (NaN if not identifiable)."""
    normal_matrix = np.zeros((quarter_count, quarter_count))
    rhs = np.zeros(quarter_count)
    identity = np.eye(quarter_count)
    for row in pair_totals:
        design_row = identity[row.later] - identity[row.earlier]
        normal_matrix += row.pairs * np.outer(design_row, design_row)
        rhs += row.growth * design_row
    connected_to_base = np.linalg.matrix_power(
        (normal_matrix != 0) | identity.astype(bool), quarter_count
    )[0]
    free_indices = np.flatnonzero(connected_to_base)[1:]
    effects = np.where(connected_to_base, 0.0, np.nan)
    effects[free_indices] = np.linalg.solve(
        normal_matrix[np.ix_(free_indices, free_indices)], rhs[free_indices]
    )
    return normal_matrix.diagonal(), effects
