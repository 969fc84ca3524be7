"""Readers for the corpus tables, and helpers for intermediate tables that must survive executor loss."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from hearthline.settings import new_work_dir
from hearthline.sources.tables import table_path

_ROW_GROUP_BYTES = 16 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels for a subset of documents: ``doc_id`` and ``quality`` (0 or 1)."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from training: ``item_id`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def doc_id() -> Column:
    """Return ``doc_id`` cast to bigint, so that it hashes consistently regardless of the source integer type."""
    return col("doc_id").cast("long").alias("doc_id")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def materialize_parquet(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared work directory and read it back.

    This is smaller than a checkpoint and allows column pruning.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
