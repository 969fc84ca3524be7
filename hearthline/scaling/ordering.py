"""Ranking, lag/lead and latest-row operators that avoid sorting a whole table or a hot key in a single task."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from hearthline.functions.columns import ColumnOrName, column
from hearthline.scaling.checkpoints import checkpoint, checkpoint_with_metrics, snapshot
from hearthline.scaling.joins import MAX_SALT_BUCKETS, join_dimension
from hearthline.settings import get_hot_key_rows

_CHUNK_COLUMN = "_stretch"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str = "row_id", **aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Columns named in ``aggregates`` are aggregated instead.

    Uses an aggregation rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    row_struct = struct(
        *[column(name) for name in df.columns if name not in (*keys, *aggregates)]
    )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    latest_df = df.groupBy(*keys).agg(
        max_by(row_struct, order_by).alias("_latest"), *agg_exprs
    )
    return latest_df.select(*keys, "_latest.*", *aggregates)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered in ``rank_col``. Spark also applies the limit map-side."""
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= n).withColumn(
        rank_col, col(rank_col).cast("long")
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the global 1-based row number, ordered by ``order_by``."""
    return with_running_sum(df, order_by, lit(1), output_col)


def with_running_sum(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    value: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the global running sum of the non-null ``value``, ordered by ``order_by``."""
    df, row_count = snapshot(df)
    threshold = get_hot_key_rows(df.sparkSession)
    total = F.sum(column(value))
    running_window = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if row_count <= threshold:
        return df.withColumn(output_col, total.over(running_window))
    # Range boundaries are sampled, so checkpoint to ensure both downstream plans see the same partitions.
    chunked_df = df.repartitionByRange(
        min(math.ceil(row_count / threshold), MAX_SALT_BUCKETS), *order_by
    )
    chunked_df = checkpoint(chunked_df.withColumn(_CHUNK_COLUMN, spark_partition_id()))
    offset = F.sum("_total").over(Window.orderBy(_CHUNK_COLUMN)) - col("_total")
    offsets = (
        chunked_df.groupBy(_CHUNK_COLUMN)
        .agg(total.alias("_total"))
        .select(_CHUNK_COLUMN, offset.alias("_earlier"))
    )
    running_sum = col("_earlier") + total.over(
        running_window.partitionBy(_CHUNK_COLUMN)
    )
    return (
        join_dimension(chunked_df, offsets, [_CHUNK_COLUMN])
        .withColumn(output_col, running_sum)
        .drop(_CHUNK_COLUMN, "_earlier")
    )


def split_hot_keys(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Prepare ``df`` for :func:`with_lag_lead` by splitting hot keys into range chunks of the numeric ``order_by``.

    Returns ``df`` unchanged if there are no hot keys; otherwise adds a chunk id column.
    """
    threshold = get_hot_key_rows(df.sparkSession)
    key_counts = (
        df.groupBy(key)
        .agg(count("*").alias("_length"))
        .filter(col("_length") > threshold)
    )
    hot_keys, metrics = checkpoint_with_metrics(key_counts, rows=F.sum("_length"))
    if metrics["rows"] is None:
        return df
    flagged_df = join_dimension(df, hot_keys, [key])
    is_hot = col("_length").isNotNull()
    num_chunks = min(math.ceil(metrics["rows"] / threshold), MAX_SALT_BUCKETS)
    probabilities = [index / num_chunks for index in range(1, num_chunks)]
    boundaries = flagged_df.filter(is_hot).approxQuantile(
        order_by, probabilities, 0.1 / num_chunks
    )
    bucketizer = Bucketizer(
        splits=sorted({-math.inf, *boundaries, math.inf}),
        inputCol=order_by,
        outputCol=_CHUNK_COLUMN,
    )
    return (
        bucketizer.transform(flagged_df)
        .withColumn(_CHUNK_COLUMN, when(is_hot, col(_CHUNK_COLUMN)))
        .drop("_length")
    )


def with_lag_lead(
    df: DataFrame, key: str, order_by: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add each row's ``position`` within its key, and the ``previous`` and ``following`` row's ``value_cols``.

    ``df`` is the output of :func:`split_hot_keys`, optionally filtered. Each chunk is sorted independently,
    and values across chunk boundaries are filled in from a one-row summary of each chunk.
    """
    is_split = _CHUNK_COLUMN in df.columns
    partition_cols = [key, _CHUNK_COLUMN] if is_split else [key]
    values = struct(*value_cols)
    row_window = Window.partitionBy(*partition_cols).orderBy(order_by)
    position = row_number().over(row_window).cast("long")
    previous = lag(values).over(row_window)
    following = lead(values).over(row_window)
    if not is_split:
        return df.withColumns(
            {"position": position, "previous": previous, "following": following}
        )

    chunk_window = Window.partitionBy(key).orderBy(_CHUNK_COLUMN)
    boundary_values = struct(
        (F.sum("length").over(chunk_window) - col("length")).alias("earlier_rows"),
        lag("last").over(chunk_window).alias("previous"),
        lead("first").over(chunk_window).alias("following"),
    )
    chunk_summaries = (
        df.dropna(subset=_CHUNK_COLUMN)
        .groupBy(*partition_cols)
        .agg(
            count("*").alias("length"),
            min_by(values, order_by).alias("first"),
            max_by(values, order_by).alias("last"),
        )
        .select(*partition_cols, boundary_values.alias("_beyond"))
    )
    lag_lead_cols = {
        "position": position + coalesce("_beyond.earlier_rows", lit(0)),
        "previous": coalesce(previous, "_beyond.previous"),
        "following": coalesce(following, "_beyond.following"),
    }
    return (
        join_dimension(df, chunk_summaries, partition_cols)
        .withColumns(lag_lead_cols)
        .drop("_beyond")
    )
