"""Queries for market metrics and the feature engineering stage on the loaded sold records."""

import logging

from pyspark.sql import DataFrame, SparkSession

from hearthline.errors import QualityGateError
from hearthline.operators import features
from hearthline.operators.cleaning import cleaned_sales, with_quality_flags
from hearthline.operators.shaping import cast_columns
from hearthline.plans.datasets import CLEANED, ENRICHED
from hearthline.plans.features import enrich, run_features
from hearthline.queries.inputs import load_enriched_sales, load_raw_sold_records
from hearthline.settings import new_work_dir
from hearthline.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)


def market_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price ratios, date parts and durations for all sold records, including invalid ones."""
    metrics_df = features.with_market_metrics(
        cast_columns(read_table(spark, data_dir, "sold_records"))
    )
    return metrics_df.select("row_id", *features.METRIC_COLUMNS)


def complete_feature_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 25 cleaned sales that have every metric and a district."""
    return features.complete_sample(load_enriched_sales(spark, data_dir))


def county_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales counts, median prices and durations, and school district coverage by county."""
    return features.segment_summary(load_enriched_sales(spark, data_dir))


def metric_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the non-null rate of each engineered column in the cleaned sales."""
    return features.completeness_summary(load_enriched_sales(spark, data_dir))


def engineer_market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature stage on the cleaned sales and return their engineered columns.

    If the district quality gate fails and blocks publishing, the rows are still returned for inspection.
    """
    work_dir = new_work_dir(spark, "features")
    CLEANED.publish(
        with_quality_flags(cleaned_sales(load_raw_sold_records(spark, data_dir))),
        work_dir,
    )
    try:
        enriched_df = run_features(
            spark, work_dir, table_path(data_dir, "district_features")
        ).read_table(ENRICHED.name)
    except QualityGateError as error:
        logger.warning("The enriched sales were not published: %s", error)
        enriched_df = enrich(
            CLEANED.read(spark, work_dir),
            read_table(spark, data_dir, "district_features"),
        )
    return enriched_df.select(
        "row_id", "listing_key", "county_or_parish", *features.ENGINEERED_COLUMNS
    )
