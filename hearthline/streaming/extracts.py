"""Streaming ingestion of extract records."""

from pyspark.sql import DataFrame

from hearthline.operators.residential import residential
from hearthline.schema import DATASETS
from hearthline.sources.extracts import (
    DEFAULT_FEED,
    FeedConfig,
    merge_column_names,
    find_archived_extracts,
    parse_archived_extracts,
)
from hearthline.streaming.sinks import StreamOutput, append_rows


def load_extracts(
    lines_df: DataFrame,
    files_df: DataFrame,
    output_dir: str,
    feed: FeedConfig = DEFAULT_FEED,
    interval: str | None = None,
) -> dict[str, StreamOutput]:
    """Parse the ``lines_df`` stream and append its Residential records to one table per dataset.

    ``files_df`` is the static file metadata table, which determines the files to load and provides their headers.
    """
    selected_extracts = find_archived_extracts(files_df, DATASETS, feed)
    outputs = {}
    for dataset in DATASETS:
        extracts = [
            extract for extract in selected_extracts if extract.dataset == dataset
        ]
        column_names = list(
            dict.fromkeys([*merge_column_names(extracts), "property_type"])
        )
        records_df = residential(
            parse_archived_extracts(lines_df, extracts, column_names)
        )
        outputs[dataset] = append_rows(records_df, f"{output_dir}/{dataset}", interval)
    return outputs
