"""Deterministic stratified sampling with exact sample sizes."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, row_number, shiftright, xxhash64

from hearthline.scaling.checkpoints import snapshot
from hearthline.scaling.joins import join_dimension
from hearthline.settings import get_max_group_rows


def stratified_sample(
    df: DataFrame, stratum_col: str, sampling_interval: int = 100, seed: int = 0
) -> DataFrame:
    """Sample ``ceil(n / sampling_interval)`` of the ``n`` rows for each value of ``stratum_col``, including null.

    Appends ``stratum_rows`` and ``sample_weight``. The rows with the smallest hash of ``row_id`` are selected,
    so the sample does not depend on the input's partitioning or order. Hashes are counted per bucket first; only
    the leading buckets of a stratum are then sorted, each independently. ``df`` is checkpointed.
    """
    df, row_count = snapshot(df)
    bucket_bits = math.ceil(
        math.log2(
            max(2, sampling_interval, row_count / get_max_group_rows(df.sparkSession))
        )
    )
    row_hash = xxhash64(lit(seed), "row_id")
    bucketed = df.withColumn("_bucket", shiftright(row_hash, 64 - bucket_bits))

    stratum_window = Window.partitionBy(stratum_col)
    sample_size = ceil(col("stratum_rows") / sampling_interval)
    bucket_offset = F.sum("count").over(stratum_window.orderBy("_bucket")) - col(
        "count"
    )
    quotas = (
        bucketed.groupBy(stratum_col, "_bucket")
        .count()
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn("_quota", sample_size - bucket_offset)
        .filter(col("_quota") > 0)
        .drop("count")
    )
    return (
        join_dimension(bucketed, quotas, [stratum_col, "_bucket"], "inner")
        .withColumn(
            "_place",
            row_number().over(
                Window.partitionBy(stratum_col, "_bucket").orderBy(row_hash, "row_id")
            ),
        )
        .filter(col("_place") <= col("_quota"))
        .select(
            *df.columns,
            "stratum_rows",
            (col("stratum_rows") / sample_size).alias("sample_weight")
        )
    )
