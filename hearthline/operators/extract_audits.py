"""Audit reports on raw monthly extracts: completeness, truncated records and column drift.

The file manifests broadcast in this module have at most one row per dataset and month.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    posexplode,
    size,
    when,
)

from hearthline.errors import MissingColumnsError, MissingInputError
from hearthline.functions.arithmetic import percent
from hearthline.functions.columns import column
from hearthline.functions.csv_fields import (
    field_count,
    split_record,
    strip_carriage_return,
)
from hearthline.scaling.joins import join_dimension
from hearthline.schema import DATASETS, DATE_COLUMNS, LISTING, NUMBER_COLUMNS, SOLD
from hearthline.sources.csv_files import field_positions, select_fields
from hearthline.sources.extracts import (
    DEFAULT_FEED,
    Extract,
    FeedConfig,
    merge_column_names,
    archived_records,
    manifest,
    with_fields,
)
from hearthline.sources.literals import create_local_dataframe

REQUIRED_COLUMNS = {
    LISTING: ("property_type", "listing_contract_date"),
    SOLD: (
        "listing_key",
        "property_type",
        "county_or_parish",
        *DATE_COLUMNS,
        *NUMBER_COLUMNS,
    ),
}


def missing_columns(extract: Extract) -> list[str]:
    """Return the columns required by downstream stages that are missing from ``extract``."""
    return [
        name
        for name in REQUIRED_COLUMNS[extract.dataset]
        if name not in extract.columns
    ]


def require_complete_extracts(
    extracts: Sequence[Extract],
    datasets: Sequence[str] = DATASETS,
    feed: FeedConfig = DEFAULT_FEED,
) -> None:
    """Raise an error listing any missing files and columns. This is the strict form of :func:`audit_extracts`."""
    available = {(extract.dataset, extract.month) for extract in extracts}
    file_errors = [
        f"no {' or '.join(feed.file_names(dataset, month))}"
        for dataset in datasets
        for month in feed.months
        if (dataset, month) not in available
    ]
    column_errors = [
        f"{e.file_name} lacks {', '.join(names)}"
        for e in extracts
        if (names := missing_columns(e))
    ]
    if file_errors or column_errors:
        error_class = MissingInputError if file_errors else MissingColumnsError
        raise error_class(
            f"The extracts are incomplete: {'; '.join(file_errors + column_errors)}"
        )


def audit_extracts(
    lines: DataFrame, extracts: Sequence[Extract], feed: FeedConfig = DEFAULT_FEED
) -> DataFrame:
    """Report an archive's selected file, missing columns and truncated record count per dataset and month."""
    extracts_by_key = {
        (extract.dataset, extract.month): extract for extract in extracts
    }

    def build_audit_row(dataset: str, month: str) -> tuple:
        extract = extracts_by_key.get((dataset, month))
        if extract is None:
            return dataset, month, "missing", None, None, None, None
        status = "fallback" if extract.from_fallback else "normal"
        missing_names = ", ".join(missing_columns(extract))
        return (
            dataset,
            month,
            status,
            extract.file_name,
            missing_names,
            extract.file_id,
            len(extract.header),
        )

    expected_df = create_local_dataframe(
        lines.sparkSession,
        [
            build_audit_row(dataset, month)
            for dataset in DATASETS
            for month in feed.months
        ],
        "dataset string, extract_month string, status string, file_name string, missing_columns string, "
        "file_id long, width int",
    )
    counts_df = (
        archived_records(lines)
        .join(broadcast(expected_df), "file_id")
        .groupBy("file_id")
        .agg(
            count("*").alias("record_count"),
            count_if(field_count("line_text") < col("width")).alias("short_records"),
        )
    )
    has_file = col("file_id").isNotNull()
    zero_filled = {
        name: when(has_file, coalesce(name, lit(0)))
        for name in ("record_count", "short_records")
    }
    return (
        expected_df.join(counts_df, "file_id", "left")
        .withColumns(zero_filled)
        .drop("file_id", "width")
    )


def null_drift(lines: DataFrame, extracts: Sequence[Extract]) -> DataFrame:
    """Report each column's monthly null rate alongside its overall null rate for one archived dataset."""
    column_names = merge_column_names(extracts)
    manifest_df = manifest(lines.sparkSession, extracts, column_names)
    null_counts_df = (
        with_fields(lines.join(broadcast(manifest_df), "file_id"))
        .select("file_id", "fields", posexplode("positions").alias("index", "position"))
        .groupBy("file_id", "index")
        .agg(
            count("*").alias("records"),
            count_if(get("fields", "position").isNull()).alias("nulls"),
        )
    )
    columns_df = manifest_df.select(
        "file_id", "extract_month", posexplode("positions").alias("index", "position")
    )
    counts_df = columns_df.join(null_counts_df, ["file_id", "index"], "left").fillna(
        0, ["records", "nulls"]
    )
    all_months = Window.partitionBy("index")
    return counts_df.select(
        "extract_month",
        get(lit(column_names).cast("array<string>"), "index").alias("column_name"),
        (col("position") >= 0).alias("in_header"),
        col("records").alias("record_count"),
        col("nulls").alias("null_count"),
        percent("nulls", "records").alias("null_percent"),
        percent(
            F.sum("nulls").over(all_months), F.sum("records").over(all_months)
        ).alias("overall_null_percent"),
    )


def parse_lines(
    lines: DataFrame, files: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Parse all archived records, even from unselected files, into ``column_names`` and a non-null field count."""
    header = split_record(strip_carriage_return("header_line"))
    layouts_df = files.select(
        "file_id",
        "file_name",
        field_positions(header, column_names).alias("positions"),
        size(header).alias("width"),
    )
    non_null_count = size(array_compact(F.slice("fields", 1, col("width")))).cast(
        "long"
    )
    records = with_fields(
        join_dimension(lines, layouts_df, ["file_id"], "inner")
    ).withColumn("filled_fields", non_null_count)
    parsed_df = select_fields(
        records, ["filled_fields", "line_id", "file_name"], column_names
    )
    return parsed_df.select(*map(column, parsed_df.columns[1:]), "filled_fields")
