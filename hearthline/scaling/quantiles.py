"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects a group's values in a single task, which fails when a county, or the whole
table, is large. An approximation would change which sales count as outliers. Groups are therefore counted
first, and each small group is sorted in one task. For large groups, no raw values are shuffled: histograms
with map-side aggregation narrow the range containing each target rank until it holds a single distinct
value. This takes two to four passes, and both strategies return identical doubles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    exists,
    floor,
    lit,
    log2,
    posexplode,
    rint,
    signum,
    size,
    sort_array,
    transform,
    when,
)

from hearthline.scaling.checkpoints import checkpoint_with_metrics, snapshot
from hearthline.scaling.joins import Dimension, broadcast_bytes
from hearthline.settings import get_max_group_rows

BINS_PER_DOUBLING = 64
BINS_PER_RANGE = 4096

# Offset that makes log2(abs(x)) positive for every non-zero double.
_SMALLEST_EXPONENT = 1075


def exact_quantiles(
    frame: DataFrame,
    fields: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    *,
    aggregates: Sequence[Column] = (),
    row_bound: int | None = None,
) -> DataFrame:
    """Return one row per ``by`` group (a single row if ungrouped), with an array of quantiles under each field's name.

    Quantiles are linearly interpolated at position ``probability * (n - 1)`` of the ``n`` sorted non-null
    values. The array is null if there are none. ``aggregates`` are additional aliased aggregates per group.

    ``frame`` is scanned more than once. If it is already cheap to scan, pass ``row_bound``, an upper bound on
    the row count of any group; otherwise it is checkpointed and counted here.
    """
    if row_bound is None:
        frame, row_bound = snapshot(frame if aggregates else frame.select(*by, *fields))
    max_group_rows = get_max_group_rows(frame.sparkSession)
    if row_bound <= max_group_rows:
        return _by_sorting(frame, fields, probabilities, by, aggregates)
    if not by:
        return _quantiles_by_histogram(
            frame, fields, probabilities, by, aggregates, max_group_rows
        )
    large_groups = Dimension.measure(
        frame.groupBy(*by)
        .agg(count("*").alias("_size"))
        .filter(f"_size > {max_group_rows}"),
        by,
    )
    if large_groups.is_empty:
        return _by_sorting(frame, fields, probabilities, by, aggregates)
    small_quantiles = _by_sorting(
        large_groups.attach(frame, "left_anti"), fields, probabilities, by, aggregates
    )
    large_quantiles = _quantiles_by_histogram(
        large_groups.attach(frame, "left_semi"),
        fields,
        probabilities,
        by,
        aggregates,
        max_group_rows,
    )
    return small_quantiles.unionByName(large_quantiles)


def exact_medians(
    frame: DataFrame,
    fields: Sequence[str],
    by: Sequence[str] = (),
    *,
    aggregates: Sequence[Column] = (),
    row_bound: int | None = None,
) -> DataFrame:
    """Like :func:`exact_quantiles`, but return one ``median_<field>`` column per field."""
    quantiles_df = exact_quantiles(
        frame, fields, [0.5], by, aggregates=aggregates, row_bound=row_bound
    )
    other_cols = [name for name in quantiles_df.columns if name not in fields]
    return quantiles_df.select(
        *other_cols, *[col(name)[0].alias(f"median_{name}") for name in fields]
    )


def _by_sorting(
    frame: DataFrame,
    fields: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    def compute_quantiles(values: Column) -> Column:
        def quantile_at(probability: Column) -> Column:
            position = probability * (size(values) - 1)
            return _interpolate(
                values[floor(position)], values[ceil(position)], position
            )

        return when(
            size(values) > 0, transform(_fractions_array(probabilities), quantile_at)
        )

    sorted_values = [
        sort_array(collect_list(col(name).cast("double"))) for name in fields
    ]
    field_quantiles = transform(array(*sorted_values), compute_quantiles).alias(
        "_per_field"
    )
    aggregated_df = frame.groupBy(*by).agg(*aggregates, field_quantiles)
    quantile_cols = {
        name: col("_per_field")[index] for index, name in enumerate(fields)
    }
    return aggregated_df.withColumns(quantile_cols).drop("_per_field")


def _quantiles_by_histogram(
    frame: DataFrame,
    fields: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str],
    aggregates: Sequence[Column],
    max_group_rows: int,
) -> DataFrame:
    series_keys = [*by, "_field"]
    field_values = array(*[col(name).cast("double") for name in fields])
    values_df = frame.select(
        *by, posexplode(field_values).alias("_field", "_value")
    ).dropna(subset="_value")
    ranges = _find_rank_values(values_df, series_keys, probabilities, max_group_rows)

    def quantile_at(probability: float) -> Column:
        position = probability * (col("_total") - 1)
        lower, upper = (
            F.max(when(_contains_rank(round_fn(position)), col("_low")))
            for round_fn in (floor, ceil)
        )
        return _interpolate(lower, upper, position)

    quantiles_df = ranges.groupBy(*series_keys, "_total").agg(
        array(*map(quantile_at, probabilities)).alias("_quantiles")
    )
    pivot_cols = [
        when(col("_field") == i, col("_quantiles")).alias(name)
        for i, name in enumerate(fields)
    ]
    aggregated_df = frame.groupBy(*by).agg(*aggregates, count("*").alias("_size"))
    combined_df = aggregated_df.unionByName(
        quantiles_df.select(*by, *pivot_cols), allowMissingColumns=True
    ).drop("_size")
    return combined_df.groupBy(*by).agg(
        *[F.max(name).alias(name) for name in combined_df.columns if name not in by]
    )


def _find_rank_values(
    values_df: DataFrame,
    series_keys: Sequence[str],
    probabilities: Sequence[float],
    max_group_rows: int,
) -> DataFrame:
    """Find the values (``_low``) at the target ranks of each series.

    A range contains ``_size`` values between ``_low`` and ``_high``; ``_below`` of the series' ``_total`` values
    are smaller. Splitting a range always puts its endpoints in different bins, so every pass makes progress.
    """
    value = col("_value")
    low = col("_low")
    high = col("_high")
    log_bin = rint(
        (log2(F.abs(value)) + _SMALLEST_EXPONENT) * BINS_PER_DOUBLING
    ) * signum(value)
    bins = _histogram(values_df, series_keys, log_bin).withColumns(
        {
            "_total": F.sum("_size").over(Window.partitionBy(*series_keys)),
            "_below": lit(0),
        }
    )
    ranges = _filter_target_bins(bins, series_keys, probabilities)
    refined_bin = when(col("_size") <= max_group_rows, value).otherwise(
        rint((value - low) / (high - low) * BINS_PER_RANGE)
    )
    while True:
        ranges, metrics = checkpoint_with_metrics(
            ranges,
            largest_open=F.max(when(low < high, col("_size"))),
            size=broadcast_bytes(ranges.schema),
        )
        if metrics["largest_open"] is None:
            return ranges
        unresolved_ranges = Dimension(
            ranges.filter(low < high), tuple(series_keys), metrics["size"]
        )
        in_range_df = unresolved_ranges.attach(
            values_df, "inner", value.between(low, high)
        )
        parent_keys = [*series_keys, "_total", "_below"]
        refined_ranges = _filter_target_bins(
            _histogram(in_range_df, parent_keys, refined_bin),
            parent_keys,
            probabilities,
        )
        ranges = ranges.filter(low == high).unionByName(refined_ranges)
        if metrics["largest_open"] <= max_group_rows:
            return ranges


def _histogram(
    values_df: DataFrame, keys: Sequence[str], bin_expr: Column
) -> DataFrame:
    return (
        values_df.groupBy(*keys, bin_expr.alias("_bin"))
        .agg(
            count("*").alias("_size"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
        )
        .drop("_bin")
    )


def _filter_target_bins(
    bins: DataFrame, parent_keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    def contains_target_rank(probability: Column) -> Column:
        position = probability * (col("_total") - 1)
        return _contains_rank(floor(position)) | _contains_rank(ceil(position))

    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*parent_keys).orderBy("_low")
    )
    ranked_bins = bins.withColumn(
        "_below", col("_below") + cumulative_count - col("_size")
    )
    return ranked_bins.filter(
        exists(_fractions_array(probabilities), contains_target_rank)
    )


def _contains_rank(rank: Column) -> Column:
    return (rank >= col("_below")) & (rank < col("_below") + col("_size"))


def _interpolate(lower: Column, upper: Column, position: Column) -> Column:
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * (position - floor(position))
    )


def _fractions_array(probabilities: Sequence[float]) -> Column:
    return lit([float(probability) for probability in probabilities])
