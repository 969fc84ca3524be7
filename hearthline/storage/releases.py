"""Publish job outputs to fixed paths.

Spark's overwrite mode deletes the old output before the new one exists, so a failed job leaves no data. Instead,
each run writes all its outputs to a staging directory. Once every write succeeds, each part file is moved to the
output's fixed path, replacing the existing part with the same number. No published files are deleted and no stale
data accumulates: if an earlier run wrote more part files, the extra ones are overwritten with empty parts.
"""

import csv
import io
import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthline.errors import MissingInputError
from hearthline.sources import filesystem
from hearthline.sources.csv_files import read_csv

PUBLISHED_MARKER = "_PUBLISHED"
# Most readers cannot split a multiline CSV file across tasks, so limit the size of each part file.
CSV_ROWS_PER_PART = 500_000

_PART_NAME_PATTERN = re.compile(r"part-\d{6,}\.(csv|parquet)")


@dataclass
class Release:
    """The output of one job run: a directory of Parquet tables and CSV exports, with JSON metadata in ``details``."""

    spark: SparkSession
    path: str
    details: dict[str, Any] = field(
        default_factory=lambda: {"identity": uuid.uuid4().hex}
    )
    # Maps each output directory written by this run to a factory for the contents of an empty part file.
    blank_parts: dict[str, Callable[[], bytes]] = field(default_factory=dict)

    @property
    def identity(self) -> str:
        """Unique ID of this release, distinct even from earlier releases at the same path."""
        return self.details["identity"]

    def table_path(self, name: str) -> str:
        """Return the directory of the Parquet table ``name``."""
        return f"{self.path}/{name}.parquet"

    def csv_path(self, name: str) -> str:
        """Return the directory of the CSV export ``name``."""
        return f"{self.path}/{name}.csv"

    def write_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` as Parquet and return the written table, which is readable until the release is published."""
        df.write.parquet(self.table_path(name), partitionBy=partition_by)
        self.details.setdefault("schemas", {})[name] = df.schema.jsonValue()
        self.blank_parts[f"{name}.parquet"] = partial(_empty_parquet_bytes, df.schema)
        return self.read_table(name)

    def table_schema(self, name: str) -> StructType:
        """Return the schema that the table ``name`` was written with."""
        return StructType.fromJson(self.details["schemas"][name])

    def read_table(self, name: str) -> DataFrame:
        """Read the Parquet table ``name``."""
        if name not in self.details.get("schemas", {}):
            raise MissingInputError(f"No dataset {name} in {self.path}")
        return self.spark.read.schema(self.table_schema(name)).parquet(
            self.table_path(name)
        )

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Export ``df`` as UTF-8 CSV part files with headers, using options that let strings round-trip unchanged."""
        df.write.option("maxRecordsPerFile", CSV_ROWS_PER_PART).option(
            "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss"
        ).csv(
            self.csv_path(name),
            header=True,
            escape='"',
            lineSep="\n",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        self.blank_parts[f"{name}.csv"] = partial(_csv_header_bytes, df.columns)

    def read_csv(self, name: str) -> DataFrame:
        """Read the CSV export ``name`` with all columns as strings."""
        return read_csv(self.spark, self.csv_path(name))

    def mark_published(self) -> None:
        """Write the metadata to the marker file, making the release visible to :func:`current_release`."""
        filesystem.write_text_atomic(
            self.spark, f"{self.path}/{PUBLISHED_MARKER}", json.dumps(self.details)
        )


@contextmanager
def new_release(spark: SparkSession, location: str) -> Iterator[Release]:
    """Yield a staged release whose outputs replace those at ``location`` if the block succeeds.

    If the block raises, the existing outputs are unchanged. While part files are being renamed, which copies no data,
    the location is marked unpublished so that no job reads a partial publish. Unrelated files are never modified.
    """
    staging_dir = filesystem.OwnedFolder(
        spark, f"{location}/_draft-{uuid.uuid4().hex[:12]}"
    )
    release = Release(spark, staging_dir.path)
    try:
        yield release
        moves = [
            move
            for output in release.blank_parts
            for move in _plan_publish_moves(release, output, location)
        ]
        if filesystem.exists(spark, f"{location}/{PUBLISHED_MARKER}"):
            filesystem.write_text_atomic(spark, f"{location}/{PUBLISHED_MARKER}", "")
        for source, target in moves:
            filesystem.replace(spark, source, target)
        release.path = location
        release.mark_published()
    finally:
        staging_dir.discard()


def current_release(spark: SparkSession, location: str) -> Release | None:
    """Return the release published at ``location``, or ``None`` if there is none."""
    marker_path = f"{location}/{PUBLISHED_MARKER}"
    metadata_json = (
        filesystem.read_text_file(spark, marker_path)
        if filesystem.exists(spark, marker_path)
        else ""
    )
    return (
        Release(spark, location, json.loads(metadata_json)) if metadata_json else None
    )


def require_release(spark: SparkSession, location: str) -> Release:
    """Return the :func:`current_release`, raising :class:`MissingInputError` if there is none."""
    release = current_release(spark, location)
    if release is None:
        raise MissingInputError(f"Nothing has been published at {location}")
    return release


def _plan_publish_moves(
    release: Release, output: str, location: str
) -> list[tuple[str, str]]:
    """Renumber one output's staged part files and return the ``(source, target)`` moves that publish them."""
    spark = release.spark
    source = f"{release.path}/{output}"
    target = f"{location}/{output}"
    staged_files = [
        name
        for name in filesystem.list_names(spark, source)
        if name.startswith("part-")
    ]
    parts = [
        f"part-{index:06d}.{output.rpartition('.')[2]}"
        for index in range(len(staged_files))
    ]
    for name, part in zip(staged_files, parts, strict=True):
        filesystem.replace(spark, f"{source}/{name}", f"{source}/{part}")
    if not filesystem.exists(spark, target):
        return [(source, target)]
    for stale_part in sorted(
        set(filter(_PART_NAME_PATTERN.fullmatch, filesystem.list_names(spark, target)))
        - set(parts)
    ):
        filesystem.write_file(
            spark, f"{source}/{stale_part}", release.blank_parts[output]()
        )
        parts.append(stale_part)
    return [(f"{source}/{part}", f"{target}/{part}") for part in parts]


def _empty_parquet_bytes(schema: StructType) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(to_arrow_schema(schema).empty_table(), buffer)
    return buffer.getvalue()


def _csv_header_bytes(names: list[str]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(names)
    return buffer.getvalue().encode()
