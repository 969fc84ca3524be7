"""Stage 2: profile the raw sold extracts. The outputs are for manual review; no downstream stage reads them."""

from pyspark.sql import SparkSession

from hearthline.operators import profiling
from hearthline.operators.residential import is_residential_lenient
from hearthline.operators.shaping import cast_columns
from hearthline.plans.datasets import HEADERS, PROFILED
from hearthline.plans.delivery import ExtractCache
from hearthline.plans.outputs import export, log_report
from hearthline.scaling.checkpoints import checkpoint
from hearthline.schema import SOLD
from hearthline.sources.extracts import DEFAULT_FEED, FeedConfig
from hearthline.storage.releases import Release


def run_profile(
    spark: SparkSession,
    extract_dir: str,
    output_dir: str,
    feed: FeedConfig = DEFAULT_FEED,
) -> Release:
    """Publish type, category, null and distribution reports, and the residential records they describe.

    This stage ignores case and surrounding whitespace in the property type, and parses currency strings as numbers.
    """
    with ExtractCache(spark, extract_dir, feed) as cache:
        return profile_from_cache(cache, output_dir)


def profile_from_cache(cache: ExtractCache, output_dir: str) -> Release:
    """Like :func:`run_profile`, but reuse any records that another stage has already parsed into ``cache``."""
    raw_df = cache.records(SOLD)
    residential_df = cast_columns(
        raw_df.filter(is_residential_lenient()),
        (),
        profiling.DISTRIBUTION_FIELDS,
        currency=True,
    )
    profile_df = checkpoint(profiling.profile_columns(raw_df, is_residential_lenient()))
    with PROFILED.new_release(cache.spark, output_dir) as release:
        release.details[HEADERS] = cache.headers(SOLD)
        reports = {
            "column_types": lambda: profiling.column_types(profile_df),
            "property_types": lambda: profiling.category_frequency(raw_df).orderBy(
                "frequency_rank"
            ),
            "filter_summary": lambda: profiling.filter_summary(raw_df),
            "null_counts": lambda: profiling.null_report(profile_df),
            "mostly_null_columns": lambda: profiling.mostly_null_columns(profile_df),
            "numeric_distribution": lambda: profiling.distribution_summary(
                residential_df
            ),
        }
        export(release, {PROFILED.name: lambda: residential_df}, reports)
    log_report("Columns with the most nulls", profiling.top_null_columns(profile_df))
    return release
