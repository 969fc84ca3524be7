"""Temporary Parquet materialization of a wide table that is read by several reports."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from hearthline.settings import new_work_dir
from hearthline.sources.filesystem import OwnedFolder


@contextmanager
def scratch_table(df: DataFrame) -> Iterator[DataFrame]:
    """Yield a Parquet copy of ``df`` in the shared work directory. Unlike a checkpoint, it supports column pruning."""
    spark = df.sparkSession
    scratch_dir = OwnedFolder(spark, new_work_dir(spark, "scratch"))
    try:
        df.write.parquet(f"{scratch_dir.path}/rows")
        yield spark.read.schema(df.schema).parquet(f"{scratch_dir.path}/rows")
    finally:
        scratch_dir.discard()
