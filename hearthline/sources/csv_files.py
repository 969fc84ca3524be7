"""Read CSV files with headers as string columns, aligned by column name.

Spark aligns the files in a scan by position, which silently swaps values when the column order changes between
months. Fields are therefore read by position and mapped to columns using each file's or part's own header.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, struct, transform

from hearthline.schema import LOAD_ORDER
from hearthline.sources.csv_headers import (
    CsvFile,
    CsvPart,
    deduplicate_column_names,
    read_csv_metadata,
)
from hearthline.sources.csv_records import read_records


def read_csv(spark: SparkSession, path: str, snake_case: bool = False) -> DataFrame:
    """Read a CSV file with a header, or a directory of part files, as string columns."""
    return read_csv_file(spark, read_csv_metadata(spark, path, snake_case), keep=[])


def read_csv_file(
    spark: SparkSession, file: CsvFile, keep: Sequence[str] = (LOAD_ORDER,)
) -> DataFrame:
    """Return the ``keep`` columns from :func:`scan_fields`, followed by one string column per header field."""
    records = scan_fields(spark, file.parts, file.header)
    return records.select(*keep, *records.columns[2:]).toDF(
        *keep, *deduplicate_column_names(file.header, keep)
    )


def scan_fields(
    spark: SparkSession,
    parts: Sequence[CsvPart],
    column_names: Sequence[str] | None = None,
) -> DataFrame:
    """Read the records of ``parts`` into the columns ``part`` (the part name), ``load_order`` and ``fields`` (an array).

    Empty fields and null tokens are read as null. ``load_order`` sorts records by part name, then by position
    within the part. If ``column_names`` is given, ``fields`` is replaced by one column per name.
    """
    line_seps = sorted({part.line_end for part in parts})
    scans = [
        read_records(
            spark, [part for part in parts if part.line_end == sep], column_names
        )
        for sep in line_seps
    ]
    load_order = struct(col("part").alias("file"), "block", "line").alias(LOAD_ORDER)
    records = reduce(DataFrame.union, scans)
    return records.select("part", load_order, *records.columns[3:])


def field_positions(header: Column, column_names: Sequence[str]) -> Column:
    """Return the 0-based index of each of ``column_names`` in the ``header`` array, or -1 if it is missing."""
    return transform(
        lit(list(column_names)),
        lambda name: (array_position(header, name) - 1).cast("int"),
    )


def select_fields(
    records: DataFrame, keep: Sequence[str], column_names: Sequence[str]
) -> DataFrame:
    """Select ``keep``, then one column per name, indexing ``fields`` by the :func:`field_positions` in ``positions``."""
    field_exprs = [
        f"get(fields, positions[{index}])" for index in range(len(column_names))
    ]
    return records.selectExpr(*keep, *field_exprs).toDF(
        *keep, *deduplicate_column_names(column_names, keep)
    )
