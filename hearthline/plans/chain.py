"""End-to-end pipeline that runs all six stages, from monthly CSV files to the analysis dataset and reports."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from hearthline.operators.rates import MissingRateError
from hearthline.plans.clean import run_clean
from hearthline.plans.datasets import (
    ANALYSIS,
    BUILT_FROM,
    CLEANED,
    ENRICHED,
    PROFILED,
    RATED,
    RESIDENTIAL,
)
from hearthline.plans.delivery import ExtractCache
from hearthline.plans.features import run_features
from hearthline.plans.ingest import ingest_from_cache
from hearthline.plans.outliers import run_outliers
from hearthline.plans.profile import profile_from_cache
from hearthline.plans.rates import rates_are_settled, run_rates
from hearthline.schema import DATASETS, SOLD
from hearthline.sources.extracts import DEFAULT_FEED, FeedConfig

logger = logging.getLogger(__name__)

DONE = "done"
REUSED = "reused"
FAILED = "failed"
NOT_RUN = "not_run"

# Each stage's output and input dataset, in execution order. Stages that read raw files have no input entry.
STAGE_OUTPUTS = {
    "ingest": RESIDENTIAL[SOLD],
    "profile": PROFILED,
    "rates": RATED[SOLD],
    "clean": CLEANED,
    "features": ENRICHED,
    "outliers": ANALYSIS,
}
STAGE_INPUTS = {
    "rates": RESIDENTIAL[SOLD],
    "clean": RATED[SOLD],
    "features": CLEANED,
    "outliers": ENRICHED,
}

# All CSV outputs, keyed by the subfolder of the data folder where each run writes them as ``<name>.csv``.
CSV_OUTPUTS = {
    "ingest": ("residential_listings", "residential_sales", "row_counts"),
    "profile": (
        "column_types",
        "property_types",
        "filter_summary",
        "null_counts",
        "mostly_null_columns",
        "numeric_distribution",
        "profiled_sales",
    ),
    "rates/monthly": ("monthly_mortgage_rates",),
    "rates/sold": ("rated_sales",),
    "rates/listing": ("rated_listings",),
    "clean": (
        "date_consistency",
        "geographic_quality",
        "cleaning_summary",
        "typed_nulls",
        "cleaned_sales",
    ),
    "features": (
        "enriched_sales",
        "complete_sample",
        "county_summary",
        "metric_completeness",
        "district_mapping",
    ),
    "outliers": (
        "iqr_thresholds",
        "before_and_after",
        "flagged_sales",
        "analysis_sales",
    ),
}


@dataclass(frozen=True)
class PipelineInputs:
    """Input paths and options for the pipeline. ``datasets`` must include the sold dataset."""

    extract_dir: str
    series_path: str
    layer_path: str
    feed: FeedConfig = DEFAULT_FEED
    datasets: Sequence[str] = DATASETS
    date_formats: Sequence[str] = ()


class PipelineError(RuntimeError):
    """Raised when a stage fails, chained from the original exception. ``statuses`` holds each stage's status."""

    def __init__(self, stage: str, cause: Exception, statuses: dict[str, str]) -> None:
        super().__init__(f"Stage {stage} failed: {cause}")
        self.statuses = statuses


def run_pipeline(
    spark: SparkSession,
    inputs: PipelineInputs,
    data_dir: str,
    stages: Sequence[str] = tuple(STAGE_OUTPUTS),
    resume: bool = False,
) -> dict[str, str]:
    """Run ``stages``, writing to ``data_dir``, and return the status of each. Stop at the first failure.

    With ``resume``, a stage is skipped if its published output was built from the current output of its
    upstream stage. The raw inputs are assumed to be unchanged.
    """
    extract_cache = ExtractCache(spark, inputs.extract_dir, inputs.feed)
    jobs = {
        "ingest": lambda: ingest_from_cache(extract_cache, data_dir, inputs.datasets),
        "profile": lambda: profile_from_cache(extract_cache, data_dir),
        "rates": lambda: _run_rates_for_sales(spark, inputs, data_dir),
        "clean": lambda: run_clean(spark, data_dir, inputs.date_formats),
        "features": lambda: run_features(spark, data_dir, inputs.layer_path),
        "outliers": lambda: run_outliers(spark, data_dir),
    }
    statuses = dict.fromkeys(stages, NOT_RUN)
    with extract_cache:
        for stage in stages:
            if resume and _is_up_to_date(spark, data_dir, stage, inputs.datasets):
                statuses[stage] = REUSED
            else:
                try:
                    jobs[stage]()
                except Exception as error:
                    raise PipelineError(
                        stage, error, statuses | {stage: FAILED}
                    ) from error
                statuses[stage] = DONE
            logger.info("Stage %s: %s", stage, statuses[stage])
    return statuses


def _run_rates_for_sales(
    spark: SparkSession, inputs: PipelineInputs, data_dir: str
) -> None:
    """Run the rates stage. Missing listing rates only skip publishing the listings, as no later stage reads them."""
    try:
        run_rates(
            spark,
            data_dir,
            inputs.series_path,
            datasets=inputs.datasets,
            date_formats=inputs.date_formats,
        )
    except MissingRateError as error:
        if error.dataset == SOLD:
            raise
        logger.warning("The rated listings were not published: %s", error)


def _is_up_to_date(
    spark: SparkSession, data_dir: str, stage: str, datasets: Sequence[str]
) -> bool:
    if stage == "rates" and not rates_are_settled(spark, data_dir, datasets):
        return False
    output_release = STAGE_OUTPUTS[stage].current_release(spark, data_dir)
    if output_release is None or stage not in STAGE_INPUTS:
        return output_release is not None
    input_release = STAGE_INPUTS[stage].current_release(spark, data_dir)
    return (
        input_release is not None
        and output_release.details.get(BUILT_FROM) == input_release.identity
    )
