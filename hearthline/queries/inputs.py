"""Input loaders and date constants shared by the queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthline.operators.cleaning import cleaned_sales
from hearthline.operators.districts import select_named_districts, with_district
from hearthline.operators.features import with_market_metrics
from hearthline.operators.outliers import remove_outliers
from hearthline.operators.rates import monthly_rates
from hearthline.scaling.checkpoints import Snapshot
from hearthline.sources.extracts import DEFAULT_FEED
from hearthline.sources.tables import read_table

FIRST_MONTH = DEFAULT_FEED.months[0]
LAST_MONTH = DEFAULT_FEED.months[-1]
# Exclusive end date of the period covered by the extracts.
DAY_AFTER_LAST_MONTH = "2026-07-01"
# Train/test split: models and outlier bounds are fitted on the historical months and applied to later ones.
LAST_HISTORY_MONTH = "202512"
FIRST_RECENT_MONTH = "202601"


def load_raw_sold_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw sold records with their full stored schema, for queries that need every column."""
    return read_table(spark, data_dir, "sold_records", as_stored=True)


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned sales."""
    return cleaned_sales(read_table(spark, data_dir, "sold_records"))


def load_sales_with_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned sales with their market metrics."""
    return with_market_metrics(load_sales(spark, data_dir))


def load_analysis_set(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> Snapshot:
    """Load ``columns`` and the outlier fields from the sales with market metrics, excluding outliers."""
    return remove_outliers(load_sales_with_metrics(spark, data_dir), columns)


def load_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly mortgage rates."""
    return monthly_rates(read_table(spark, data_dir, "weekly_rates"))


def load_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the geometries of the current Unified districts."""
    return select_named_districts(read_table(spark, data_dir, "district_features"))


def load_enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned sales with their market metrics and district."""
    return with_district(
        load_sales_with_metrics(spark, data_dir), load_districts(spark, data_dir)
    )
