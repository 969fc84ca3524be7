"""Data profiling queries on the raw sold records."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.operators import profiling
from hearthline.operators.residential import is_residential_lenient
from hearthline.queries.inputs import load_raw_sold_records
from hearthline.sources.tables import read_table


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest data type that fits all values in each column."""
    return profiling.column_types(
        profiling.profile_columns(load_raw_sold_records(spark, data_dir))
    )


def property_type_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and rank of each property type before filtering."""
    return profiling.category_frequency(read_table(spark, data_dir, "sold_records"))


def residential_filter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and columns before and after the lenient residential filter, and rows after the exact-match filter."""
    return profiling.filter_summary(
        read_table(spark, data_dir, "sold_records", as_stored=True)
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns by null count in the residential records, and flag those that are mostly null."""
    raw_df = load_raw_sold_records(spark, data_dir)
    return profiling.null_report(
        profiling.profile_columns(raw_df, is_residential_lenient())
    )


def numeric_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles for the main residential numeric columns, plus two that may be empty or missing."""
    residential_df = read_table(spark, data_dir, "sold_records", as_stored=True).filter(
        is_residential_lenient()
    )
    columns = [*profiling.DISTRIBUTION_FIELDS, "fireplaces_total", "association_fee"]
    return profiling.distribution_summary(residential_df, columns)


def coercion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cast failures by month and typed column, and how many of them currency parsing would recover."""
    return profiling.cast_failure_summary(read_table(spark, data_dir, "sold_records"))
