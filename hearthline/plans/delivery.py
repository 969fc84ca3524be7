"""Cache for a directory of monthly extracts, so that they are parsed once and shared across stages."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from hearthline.operators.shaping import require_columns
from hearthline.plans.headers import extract_headers
from hearthline.sources.extracts import (
    DEFAULT_FEED,
    Extract,
    FeedConfig,
    find_extracts,
    read_extracts,
)
from hearthline.storage.scratch import scratch_table


class ExtractCache(ExitStack):
    """Lazily discovers and parses a dataset's files, and caches a columnar copy until the context exits."""

    def __init__(
        self, spark: SparkSession, extract_dir: str, feed: FeedConfig = DEFAULT_FEED
    ) -> None:
        super().__init__()
        self.spark = spark
        self.extract_dir = extract_dir
        self.feed = feed
        self._extracts: dict[str, list[Extract]] = {}
        self._records: dict[str, DataFrame] = {}

    def extracts(self, dataset: str) -> list[Extract]:
        """Return the extract files selected for ``dataset``."""
        if dataset not in self._extracts:
            self._extracts[dataset] = find_extracts(
                self.spark, self.extract_dir, dataset, self.feed
            )
        return self._extracts[dataset]

    def headers(self, dataset: str) -> dict[str, str]:
        """Map the column names of :meth:`records` to the feed's original headers."""
        return extract_headers(self.extracts(dataset), self.feed)

    def records(self, dataset: str) -> DataFrame:
        """Return all records of ``dataset`` as strings. At least one file must have a property type column."""
        if dataset not in self._records:
            raw_df = read_extracts(self.spark, self.extracts(dataset))
            require_columns(raw_df, ["property_type"], f"Every {dataset} extract")
            self._records[dataset] = self.enter_context(scratch_table(raw_df))
        return self._records[dataset]
