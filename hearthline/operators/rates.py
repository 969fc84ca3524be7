"""30-year mortgage rate enrichment: monthly averages, the join to records, and the coverage quality gate."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, coalesce, col, count, count_if, lit

from hearthline.errors import QualityGateError, MissingColumnsError
from hearthline.functions.arithmetic import round_half_even
from hearthline.functions.dates import month_key
from hearthline.operators.shaping import require_columns, filter_not_null, cast_columns
from hearthline.scaling.joins import join_on
from hearthline.schema import LISTING, RATE, RATE_MONTH, SOLD

# The date column used for each dataset's rate lookup. Sales come first because they are published first.
RATE_DATE_COLUMNS = {SOLD: "close_date", LISTING: "listing_contract_date"}
# Placeholder month for records with a null or unparseable date.
MISSING_MONTH_LABEL = "NaT"


@dataclass(frozen=True)
class RateCoverage:
    """A dataset's total row count and its per-month counts of rows with no matching rate."""

    total_rows: int
    unmatched_months: dict[str, int]

    @property
    def missing_dates(self) -> int:
        """Number of rows with a null or unparseable date."""
        return self.unmatched_months.get(MISSING_MONTH_LABEL, 0)

    @property
    def missing_rates(self) -> int:
        """Number of rows without a rate, including those without a date."""
        return sum(self.unmatched_months.values())


class MissingRateError(QualityGateError):
    """Raised when rows of ``dataset`` have no rate. ``coverage`` holds the counts for every dataset checked."""

    def __init__(self, dataset: str, coverage: Mapping[str, RateCoverage]) -> None:
        counts = coverage[dataset]
        months = ", ".join(
            f"{month}: {row_count}"
            for month, row_count in sorted(counts.unmatched_months.items())
        )
        super().__init__(
            f"{counts.missing_rates} of {counts.total_rows} {dataset} rows have no rate ({months})"
        )
        self.dataset, self.coverage = dataset, coverage


def parse_rate_observations(series: DataFrame) -> DataFrame:
    """Parse a two-column series by position into ``rate_date`` and ``weekly_rate``, dropping invalid rows."""
    if len(series.columns) != 2:
        raise MissingColumnsError(
            f"A rate series has a date and a rate column, not {series.columns}"
        )
    typed_df = cast_columns(
        series.toDF("rate_date", "weekly_rate"), ["rate_date"], ["weekly_rate"]
    )
    return filter_not_null(typed_df, typed_df.columns)


def monthly_rates(series: DataFrame) -> DataFrame:
    """Return the mean rate for each month with observations, rounded to 3 decimals."""
    return (
        parse_rate_observations(series)
        .groupBy(month_key("rate_date").alias(RATE_MONTH))
        .agg(round_half_even(avg("weekly_rate"), 3).alias(RATE))
    )


def with_monthly_rate(
    records: DataFrame,
    rates: DataFrame,
    date_column: str = "close_date",
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Cast ``date_column`` and append its month and that month's rate. Missing rates are not forward-filled.

    :func:`monthly_rates` has at most one row per month in the valid date range (7,008 in total), so it is
    broadcast. The join neither shuffles nor duplicates ``records``, which may be a streaming DataFrame.
    """
    require_columns(records, [date_column])
    typed_df = cast_columns(
        records.drop(RATE_MONTH, RATE), [date_column], (), date_formats=date_formats
    )
    return join_on(
        typed_df.withColumn(RATE_MONTH, month_key(date_column)),
        broadcast(rates),
        [RATE_MONTH],
        "left",
    )


def monthly_coverage(rated_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count ``total_rows`` and ``unmatched_rows`` (rows with no rate) per ``group_by`` key and month."""
    return rated_df.groupBy(
        *group_by, coalesce(RATE_MONTH, lit(MISSING_MONTH_LABEL)).alias(RATE_MONTH)
    ).agg(
        count("*").alias("total_rows"),
        count_if(col(RATE).isNull()).alias("unmatched_rows"),
    )


def unmatched_months(rated_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the months that fail the coverage quality gate, with their ``unmatched_rows`` counts."""
    return (
        monthly_coverage(rated_df, group_by)
        .filter(col("unmatched_rows") > 0)
        .drop("total_rows")
    )


def measure_coverage(rated_df: DataFrame) -> RateCoverage:
    """Compute rate coverage in a single pass that reads only the date column and collects one row per month."""
    monthly_counts = monthly_coverage(rated_df).collect()
    unmatched = {
        row[RATE_MONTH]: row.unmatched_rows
        for row in monthly_counts
        if row.unmatched_rows
    }
    return RateCoverage(sum(row.total_rows for row in monthly_counts), unmatched)
