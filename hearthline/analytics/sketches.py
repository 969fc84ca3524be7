"""Approximate aggregations for screening and dashboards, using single-pass, low-memory mergeable sketches.

Each sketch is configured several times more accurately than its stated error bound, to allow for merge error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from hearthline.operators.outliers import QUARTILES, Fence, as_double
from hearthline.operators.profiling import PERCENTILES
from hearthline.operators.shaping import cells, build_report
from hearthline.scaling.checkpoints import checkpoint

_SAFETY_FACTOR = 4
# Maximum number of partial sketches that a single task merges per group.
MAX_MERGED_SKETCHES = 4096
_HLL_SALTS = 64
# 2^14 registers give a standard error of 0.8 percent, so a 5 percent error is six standard errors.
_HLL_LG_CONFIG_K = 14


def prepare_sketch_input(rows: DataFrame, *names: str) -> DataFrame:
    """Select the columns ``names`` and cap the partition count so that one task can merge all partial sketches.

    The scan keeps its full parallelism. Only the selected columns are shuffled, and only if the cap is exceeded.
    """
    selected = rows.select(*names)
    return (
        selected.repartition(MAX_MERGED_SKETCHES)
        if selected.rdd.getNumPartitions() > MAX_MERGED_SKETCHES
        else selected
    )


def approx_quantiles(
    field: str, fractions: float | Sequence[float], rank_error: float
) -> Column:
    """Aggregate ``field`` to approximate quantiles at ``fractions``, accurate to ``rank_error * n`` ranks."""
    return percentile_approx(field, fractions, round(_SAFETY_FACTOR / rank_error))


def estimate_distribution(
    records: DataFrame, fields: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Return one row per numeric field with its exact count, min and max and its approximate percentiles."""

    def build_field_stats(name: str) -> Column:
        return struct(
            lit(name).alias("field_name"),
            count(name).alias("value_count"),
            F.min(name).alias("min_value"),
            approx_quantiles(name, list(PERCENTILES.values()), rank_error).alias(
                "percentiles"
            ),
            F.max(name).alias("max_value"),
        ).alias(name)

    return cells(
        prepare_sketch_input(records, *fields).agg(*map(build_field_stats, fields)),
        fields,
    ).select(
        "value.field_name",
        "value.value_count",
        "value.min_value",
        *[
            col("value.percentiles")[index].alias(label)
            for index, label in enumerate(PERCENTILES)
        ],
        "value.max_value",
    )


def estimate_outlier_thresholds(
    sales: DataFrame, fields: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Return one row per field with approximate quartiles, their IQR fences and the exact count outside the fences."""
    values = checkpoint(sales.select(*fields))
    quartile_exprs = [approx_quantiles(name, QUARTILES, rank_error) for name in fields]
    quartiles = prepare_sketch_input(values, *fields).agg(*quartile_exprs).first()
    fences = {
        name: Fence(*(pair or (None, None)))
        for name, pair in zip(fields, quartiles, strict=True)
    }
    rows = [
        {
            "field_name": name,
            "value_count": count(name),
            "q1": as_double(fence.q1),
            "q3": as_double(fence.q3),
            "lower_bound": as_double(fence.lower),
            "upper_bound": as_double(fence.upper),
            "outlier_rows": count_if(fence.excludes(col(name))),
        }
        for name, fence in fences.items()
    ]
    return build_report(values, rows)


def estimate_medians(
    sales: DataFrame,
    fields: Sequence[str],
    by: Sequence[str],
    rank_error: float = 0.005,
) -> DataFrame:
    """Group by ``by`` and return the exact sales count and an approximate ``median_<field>`` for each field."""
    medians = [
        approx_quantiles(name, 0.5, rank_error).alias(f"median_{name}")
        for name in fields
    ]
    return (
        prepare_sketch_input(sales, *by, *fields)
        .groupBy(*by)
        .agg(count("*").alias("sold_records"), *medians)
    )


def estimate_distinct_counts(records: DataFrame, by: str, **counted: str) -> DataFrame:
    """Return record counts and approximate distinct counts per value of ``by``, plus a total row marked ``is_total``.

    Each keyword argument maps an output column to the column to count. The total merges the per-group sketches.
    """

    def build_hll_sketch(source: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings and they must be counted.
        return hll_sketch_agg(
            when(col(source).isNotNull(), xxhash64(source)), _HLL_LG_CONFIG_K
        )

    # Salt and merge in two stages so that no single task merges a sketch from every input partition.
    salted = (
        records.withColumn("_salt", spark_partition_id() % _HLL_SALTS)
        .groupBy(by, "_salt")
        .agg(
            count("*").alias("record_count"),
            *[build_hll_sketch(source).alias(name) for name, source in counted.items()],
        )
    )
    merge_exprs = [
        coalesce(F.sum("record_count"), lit(0)).alias("record_count"),
        *[hll_union_agg(name).alias(name) for name in counted],
    ]
    groups = checkpoint(salted.groupBy(by).agg(*merge_exprs))
    total = groups.agg(*merge_exprs)
    combined = groups.withColumn("is_total", lit(False)).unionByName(
        total.withColumn("is_total", lit(True)), allowMissingColumns=True
    )
    return combined.select(
        "is_total",
        by,
        "record_count",
        *[hll_sketch_estimate(name).alias(name) for name in counted],
    )
