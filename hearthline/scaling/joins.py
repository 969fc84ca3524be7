"""Skew-resistant equi-joins that spread hot keys across tasks. All joins use null-safe key equality."""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from hearthline.functions.columns import built_once, column
from hearthline.scaling.checkpoints import checkpoint_with_metrics
from hearthline.settings import get_hot_key_rows, get_max_broadcast_bytes

# Row limit for the hot key table (three numeric columns), since it is broadcast. Any key beyond
# the limit accounts for less than 1/10,000 of the work and is still joined in full, without salting.
MAX_HOT_KEYS = 10_000
# Maximum number of salt buckets per key on each side of a join.
MAX_SALT_BUCKETS = 4096
# Hot keys cannot be detected up front in a stream, so every key is salted into this many buckets.
STREAM_SALT_BUCKETS = 16

_WORD_BYTES = 8


@dataclass(frozen=True)
class Dimension:
    """A lookup table with its join keys and measured size."""

    frame: DataFrame
    keys: tuple[str, ...]
    size_bytes: int

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> "Dimension":
        """Checkpoint ``df`` and record its estimated in-memory size."""
        checkpointed_df, metrics = checkpoint_with_metrics(
            df, size=broadcast_bytes(df.schema)
        )
        return cls(checkpointed_df, tuple(keys), metrics["size"])

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.size_bytes == 0

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= get_max_broadcast_bytes(self.frame.sparkSession)

    def attach(
        self, fact_df: DataFrame, how: str = "left", condition: Column | None = None
    ) -> DataFrame:
        """Join the table to ``fact_df``, using a broadcast join if it fits and a salted shuffle join otherwise."""
        if self.fits_broadcast:
            return join_on(fact_df, broadcast(self.frame), self.keys, how, condition)
        return salted_join(fact_df, self.frame, self.keys, how, condition)


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Measure the size of ``dimension_df`` and join it to ``fact_df``; see :class:`Dimension`."""
    return Dimension.measure(dimension_df, keys).attach(fact_df, how, condition)


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the left side's columns first and in order."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    predicates = [
        column(key).eqNullSafe(column(alias)) for key, alias in key_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    joined_df = left.join(
        right.withColumnsRenamed(key_aliases), reduce(operator.and_, predicates), how
    )
    return joined_df.drop(*key_aliases.values())


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a side that grows with the data, where Spark's size estimate cannot be trusted."""
    return df.hint("merge")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Run :func:`join_on` as a shuffle join, salting hot keys to spread their row pairs across tasks.

    A hot key's left rows are split into salt buckets, as are its right rows for an inner join. Each pair of
    left and right buckets gets its own join key. Rows with other keys are not replicated.
    """
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise TypeError(
            f"Both sides must have the same types in {list(keys)}, or equal keys would hash apart."
        )
    if left.isStreaming:
        bucket_counts = {
            "_left_slices": lit(STREAM_SALT_BUCKETS),
            "_right_slices": lit(1),
        }
        left, right = left.withColumns(bucket_counts), right.withColumns(bucket_counts)
    else:
        hot_keys = broadcast(
            _hot_key_salt_counts(left, right, keys, slice_right=how == "inner")
        )
        is_hot = _key_hash(keys) == col("_key_hash")
        left, right = (
            side.join(hot_keys, is_hot, "left").drop("_key_hash")
            for side in (left, right)
        )
    salt_cols = ["_left_salt", "_right_salt"]
    left, right = _add_salt(left, keys, "left", "right"), _add_salt(
        right, keys, "right", "left"
    )
    return join_on(
        left, disable_broadcast(right), [*keys, *salt_cols], how, condition
    ).drop(*salt_cols)


@built_once
def broadcast_bytes(schema: StructType) -> Column:
    """Return an aggregate expression that estimates the broadcast size, in bytes, of rows with ``schema``."""
    return coalesce(
        F.sum(_estimate_size_bytes(struct(*map(column, schema.names)), schema)), lit(0)
    )


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the join key to a fixed-width value for routing rows. A collision only causes unnecessary salting."""
    return xxhash64(*map(column, keys))


def _hot_key_salt_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str], slice_right: bool
) -> DataFrame:
    threshold = get_hot_key_rows(left.sparkSession)
    key_hash = _key_hash(keys).alias("_key_hash")
    hashes_df = left.select(key_hash, lit(True).alias("is_left")).union(
        right.select(key_hash, lit(False))
    )
    key_counts = hashes_df.groupBy("_key_hash").agg(
        greatest(count_if("is_left"), lit(1.0)).alias("left_rows"),
        greatest(count_if(~col("is_left")), lit(1.0)).alias("right_rows"),
    )

    def count_buckets(count_col: str, other_count_col: str) -> Column:
        rows_per_bucket = greatest(
            threshold / col(other_count_col), lit(math.sqrt(threshold))
        )
        return least(ceil(col(count_col) / rows_per_bucket), lit(MAX_SALT_BUCKETS))

    pair_count = col("left_rows") * col("right_rows")
    return (
        key_counts.filter(pair_count > threshold)
        .orderBy(pair_count.desc(), "_key_hash")
        .limit(MAX_HOT_KEYS)
        .select(
            "_key_hash",
            count_buckets("left_rows", "right_rows").alias("_left_slices"),
            (count_buckets("right_rows", "left_rows") if slice_right else lit(1)).alias(
                "_right_slices"
            ),
        )
    )


def _add_salt(
    df: DataFrame, keys: Sequence[str], side: str, other_side: str
) -> DataFrame:
    """Assign each row a salt for its own side, and replicate it once per salt of the other side.

    The salt is derived from the input partition id and the first non-key column, usually an id. It is
    deterministic and independent of row order, so a retried task shuffles every row to the same partition.
    """
    id_col = column(next(name for name in df.columns if name not in keys))
    num_buckets = col(f"_{side}_slices")
    other_num_buckets = col(f"_{other_side}_slices")
    salt = when(
        num_buckets > 1, pmod(xxhash64(spark_partition_id(), id_col), num_buckets)
    )
    other_salts = sequence(lit(0).cast("long"), coalesce(other_num_buckets, lit(1)) - 1)
    return (
        df.withColumn(f"_{side}_salt", salt.otherwise(0))
        .withColumn(f"_{other_side}_salt", explode(other_salts))
        .drop("_left_slices", "_right_slices")
    )


def _estimate_size_bytes(value: Column, dtype: DataType) -> Column:
    fixed_bytes = _fixed_size_bytes(dtype)
    if fixed_bytes is not None:
        return lit(fixed_bytes).cast("long")
    if isinstance(dtype, StructType):
        payload_bytes = sum(
            _estimate_size_bytes(value[field.name], field.dataType) for field in dtype
        )
    elif not isinstance(dtype, ArrayType):
        payload_bytes = octet_length(value)
    elif (element_bytes := _fixed_size_bytes(dtype.elementType)) is not None:
        payload_bytes = array_size(value).cast("long") * element_bytes
    else:
        payload_bytes = aggregate(
            value,
            lit(0).cast("long"),
            lambda acc, x: acc + _estimate_size_bytes(x, dtype.elementType),
        )
    return coalesce(payload_bytes, lit(0)).cast("long") + 2 * _WORD_BYTES


def _fixed_size_bytes(dtype: DataType) -> int | None:
    if isinstance(dtype, StructType):
        sizes = [_fixed_size_bytes(field.dataType) for field in dtype]
        return None if None in sizes else 2 * _WORD_BYTES + sum(sizes)
    return (
        None if isinstance(dtype, StringType | BinaryType | ArrayType) else _WORD_BYTES
    )
