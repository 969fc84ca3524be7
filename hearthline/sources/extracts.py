"""Select the listing and sold extract files for each month and read their records.

Extracts are read from a directory of CSV files, or from an archive of that directory stored as two tables:
the files (``file_id``, ``file_name``, ``header_line``) and their records (``file_id``, ``line_text``).
In both cases at most one file is selected per dataset and month, which bounds the size of every file manifest here.
"""

import logging
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from hearthline.errors import MissingInputError
from hearthline.functions.csv_fields import (
    split_record,
    strip_carriage_return,
    nullify_null_tokens,
)
from hearthline.functions.dates import parse_month_number
from hearthline.schema import DATASETS, LOAD_ORDER, SOLD
from hearthline.sources import filesystem
from hearthline.sources.csv_files import field_positions, scan_fields, select_fields
from hearthline.sources.csv_headers import CsvFile, read_csv_metadata, parse_header
from hearthline.sources.literals import create_local_dataframe

logger = logging.getLogger(__name__)

# The fallback for a missing sold file has this suffix, and has trailing columns that are not part of the data.
FALLBACK_SUFFIX = "_filled"
FALLBACK_EXTRA_COLUMNS = 2
# Metadata columns prepended to each record on read.
EXTRACT_METADATA_COLUMNS = ("extract_month", "from_fallback", LOAD_ORDER)


def month_range(first: str, last: str) -> tuple[str, ...]:
    """Return the months from ``first`` to ``last`` inclusive, formatted as ``yyyyMM``."""
    month_numbers = range(parse_month_number(first), parse_month_number(last) + 1)
    return tuple(f"{number // 12:04d}{number % 12 + 1:02d}" for number in month_numbers)


@dataclass(frozen=True)
class FeedConfig:
    """Configuration for an extract feed: expected months, file naming and header style."""

    months: tuple[str, ...] = month_range("202401", "202606")
    file_prefix: str = ""
    snake_case_headers: bool = False

    def file_names(self, dataset: str, month: str) -> tuple[str, ...]:
        """Return the candidate file names for a month, in order of preference."""
        stem = f"{self.file_prefix}{dataset.capitalize()}{month}"
        return (
            (f"{stem}.csv", f"{stem}{FALLBACK_SUFFIX}.csv")
            if dataset == SOLD
            else (f"{stem}.csv",)
        )

    def choose(
        self, dataset: str, available_files: Collection[str]
    ) -> Iterator[tuple[str, str, bool]]:
        """Yield ``(month, file_name, from_fallback)`` for each month with a file in ``available_files``."""
        for month in self.months:
            candidates = self.file_names(dataset, month)
            selected = next(
                (name for name in candidates if name in available_files), None
            )
            if selected is None:
                logger.warning(
                    "Skipping %s month %s: found no %s",
                    dataset,
                    month,
                    " or ".join(candidates),
                )
            else:
                yield month, selected, selected != candidates[0]


DEFAULT_FEED = FeedConfig()


@dataclass(frozen=True)
class Extract:
    """The file selected for one dataset and month. ``csv`` is set for a directory, ``file_id`` for an archive."""

    dataset: str
    month: str
    file_name: str
    from_fallback: bool
    header: tuple[str, ...]
    csv: CsvFile | None = None
    file_id: int | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        """The data columns across all parts of the file."""
        headers = (
            [part.header for part in self.csv.parts] if self.csv else [self.header]
        )
        return tuple(
            dict.fromkeys(name for header in headers for name in self.data_in(header))
        )

    def data_in(self, header: tuple[str, ...]) -> tuple[str, ...]:
        """Return the data columns of ``header``, dropping a fallback file's trailing columns by position."""
        return header[:-FALLBACK_EXTRA_COLUMNS] if self.from_fallback else header


def merge_column_names(extracts: Sequence[Extract]) -> list[str]:
    """Return the union of the columns in ``extracts``, in order of first appearance."""
    return list(dict.fromkeys(name for extract in extracts for name in extract.columns))


def find_extracts(
    spark: SparkSession, folder: str, dataset: str, feed: FeedConfig = DEFAULT_FEED
) -> list[Extract]:
    """Select the extracts for ``dataset`` in ``folder``. Log missing months, and raise if no file is found."""
    extracts = []
    for month, name, from_fallback in feed.choose(
        dataset, set(filesystem.list_names(spark, folder))
    ):
        csv_file = read_csv_metadata(spark, f"{folder}/{name}", feed.snake_case_headers)
        extracts.append(
            Extract(dataset, month, name, from_fallback, csv_file.header, csv=csv_file)
        )
    if not extracts:
        raise MissingInputError(
            f"No {dataset} extract for any of the {len(feed.months)} months in {folder}"
        )
    return extracts


def read_extracts(spark: SparkSession, extracts: Sequence[Extract]) -> DataFrame:
    """Read the files returned by :func:`find_extracts` in a single scan, even if their headers differ.

    Returns ``extract_month``, ``from_fallback``, ``load_order`` and the columns from :func:`merge_column_names`
    as strings, null where a file lacks the column. Records are not deduplicated.
    """
    column_names = merge_column_names(extracts)
    parts = [(extract, part) for extract in extracts for part in extract.csv.parts]
    manifest_df = create_local_dataframe(
        spark,
        [
            (
                part.name,
                extract.month,
                extract.from_fallback,
                extract.data_in(part.header),
            )
            for extract, part in parts
        ],
        "part string, extract_month string, from_fallback boolean, columns array<string>",
    ).withColumn("positions", field_positions(col("columns"), column_names))
    records_df = scan_fields(spark, [part for _, part in parts])
    return select_fields(
        records_df.join(broadcast(manifest_df), "part"),
        EXTRACT_METADATA_COLUMNS,
        column_names,
    )


def find_archived_extracts(
    files_df: DataFrame,
    datasets: Sequence[str] = DATASETS,
    feed: FeedConfig = DEFAULT_FEED,
) -> list[Extract]:
    """Select the extracts for ``datasets`` from an archive's files table."""
    expected_names = [
        name
        for dataset in datasets
        for month in feed.months
        for name in feed.file_names(dataset, month)
    ]
    files_by_name = {
        row.file_name: row
        for row in files_df.filter(col("file_name").isin(expected_names)).collect()
    }
    extracts = []
    for dataset in datasets:
        for month, name, from_fallback in feed.choose(dataset, files_by_name):
            header = parse_header(
                files_by_name[name].header_line, feed.snake_case_headers
            )
            extracts.append(
                Extract(
                    dataset,
                    month,
                    name,
                    from_fallback,
                    header,
                    file_id=files_by_name[name].file_id,
                )
            )
    return extracts


def parse_archived_extracts(
    lines_df: DataFrame, extracts: Sequence[Extract], column_names: Sequence[str]
) -> DataFrame:
    """Parse the records of ``extracts`` from an archive's ``lines_df``, which may be a streaming DataFrame.

    Returns ``line_id``, ``dataset``, ``extract_month`` and the columns in ``column_names`` as strings.
    """
    manifest_df = broadcast(manifest(lines_df.sparkSession, extracts, column_names))
    return select_fields(
        with_fields(lines_df.join(manifest_df, "file_id")),
        ["line_id", "dataset", "extract_month"],
        column_names,
    )


def archived_records(lines_df: DataFrame) -> DataFrame:
    """Strip carriage returns and drop empty lines, so that archived lines match a read of the original file."""
    return lines_df.withColumn("line_text", strip_carriage_return("line_text")).filter(
        col("line_text") != ""
    )


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Return :func:`archived_records` with each record split into a ``fields`` array column."""
    return archived_records(lines_df).withColumn(
        "fields", nullify_null_tokens(split_record("line_text"))
    )


def manifest(
    spark: SparkSession, extracts: Sequence[Extract], column_names: Sequence[str]
) -> DataFrame:
    """Build a manifest with one row per extract, including the field ``positions`` of ``column_names``."""
    files_df = create_local_dataframe(
        spark,
        [
            (e.dataset, e.month, e.file_name, e.file_id, e.from_fallback, e.columns)
            for e in extracts
        ],
        "dataset string, extract_month string, file_name string, file_id long, from_fallback boolean, "
        "columns array<string>",
    )
    return files_df.withColumn(
        "positions", field_positions(col("columns"), column_names)
    ).drop("columns")
