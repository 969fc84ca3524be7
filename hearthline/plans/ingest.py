"""Stage 1: combine the monthly extracts into Residential listings and sales, with a row count audit."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from hearthline.operators.extract_audits import require_complete_extracts
from hearthline.operators.residential import is_residential, residential
from hearthline.plans.datasets import HEADERS, RESIDENTIAL
from hearthline.plans.delivery import ExtractCache
from hearthline.plans.outputs import export, side_by_side
from hearthline.schema import DATASETS, SOLD
from hearthline.sources.extracts import DEFAULT_FEED, FeedConfig
from hearthline.sources.literals import create_local_dataframe
from hearthline.storage.releases import Release

ROW_COUNTS = "row_counts"
ROW_COUNTS_SCHEMA = (
    "dataset string, extract_month string, rows_before_filter long, "
    "rows_after_concat_total long, rows_after_residential_filter_total long"
)


def run_ingest(
    spark: SparkSession,
    extract_dir: str,
    output_dir: str,
    feed: FeedConfig = DEFAULT_FEED,
    datasets: Sequence[str] = DATASETS,
    strict: bool = False,
) -> Release:
    """Publish the Residential records for the months configured in ``feed``, keeping all columns.

    Unless ``strict`` is set, missing months are logged and skipped, and columns missing from a file are
    filled with nulls. A dataset with no files always raises an error.
    """
    with ExtractCache(spark, extract_dir, feed) as cache:
        if strict:
            require_complete_extracts(
                [extract for name in datasets for extract in cache.extracts(name)],
                datasets,
                feed,
            )
        return ingest_from_cache(cache, output_dir, datasets)


def ingest_from_cache(
    cache: ExtractCache, output_dir: str, datasets: Sequence[str] = DATASETS
) -> Release:
    """Like :func:`run_ingest`, but read through ``cache`` so that other stages can reuse the parsed records."""
    spark = cache.spark
    headers = {
        name: header
        for dataset in datasets
        for name, header in cache.headers(dataset).items()
    }
    with RESIDENTIAL[SOLD].new_release(spark, output_dir) as release:
        release.details[HEADERS] = headers
        audits = side_by_side(
            spark,
            *[partial(_write_dataset, release, cache, dataset) for dataset in datasets]
        )
        row_counts_df = create_local_dataframe(
            spark, [row for audit in audits for row in audit], ROW_COUNTS_SCHEMA
        )
        release.write_csv(ROW_COUNTS, row_counts_df.coalesce(1))
    return release


def _write_dataset(release: Release, cache: ExtractCache, dataset: str) -> list[tuple]:
    """Write one dataset as a table and as CSV, and return its audit rows."""
    raw_df = cache.records(dataset)
    table_name = RESIDENTIAL[dataset].name
    counts, *_ = side_by_side(
        release.spark,
        raw_df.groupBy("extract_month")
        .agg(F.count("*"), count_if(is_residential()))
        .collect,
        lambda: release.write_table(table_name, residential(raw_df)),
        lambda: export(release, {table_name: lambda: residential(raw_df)}, {}),
    )
    raw_counts = {month: count for month, count, _ in counts}
    residential_count = sum(count for *_, count in counts)
    months = [extract.month for extract in cache.extracts(dataset)]
    return [
        (
            dataset,
            month,
            raw_counts.get(month, 0),
            sum(raw_counts.values()),
            residential_count,
        )
        for month in months
    ]
