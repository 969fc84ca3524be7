"""Exact medians computed repeatedly over the same groups, as in an iterative fit.

Group sizes are counted once. The largest size determines the accuracy a quantile sketch needs to bracket each large
group's median between two bounds with few values in between. Only those values are collected, so each median takes
two passes and no recounting.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    percentile_approx,
    shiftright,
    size,
    sort_array,
    when,
)

from hearthline.scaling.checkpoints import checkpoint, checkpoint_with_metrics
from hearthline.scaling.joins import Dimension, broadcast_bytes
from hearthline.scaling.quantiles import exact_medians
from hearthline.settings import get_max_group_rows

# Above this accuracy a sketch uses more memory than histograms, so fall back to the histogram strategy.
_MAX_ACCURACY = 100_000


@dataclass(frozen=True)
class MeasuredGroups:
    """The row count per group of one column (``sizes``) and the maximum count (``largest``)."""

    sizes: Dimension
    largest: int

    @classmethod
    def of(cls, df: DataFrame, by: str) -> "MeasuredGroups":
        """Count the rows in each group."""
        counts = df.groupBy(by).agg(count("*").alias("_size"))
        counts, metrics = checkpoint_with_metrics(
            counts, largest=F.max("_size"), size=broadcast_bytes(counts.schema)
        )
        return cls(Dimension(counts, (by,), metrics["size"]), metrics["largest"] or 0)

    def medians(self, df: DataFrame, field: str) -> Dimension:
        """Return ``median_<field>`` per group. ``df`` must hold the counted rows, with ``field`` a non-null double."""
        by = self.sizes.keys
        value = col(field)
        max_group_rows = get_max_group_rows(df.sparkSession)
        # Each bound is requested at twice the sketch's rank error from the median, so they span at most six errors.
        accuracy = 6 * self.largest // max_group_rows + 1
        if self.largest <= max_group_rows or accuracy > _MAX_ACCURACY:
            return self._per_group(
                checkpoint(exact_medians(df, [field], by, row_bound=self.largest))
            )

        large_groups_df = self._per_group(
            self.sizes.frame.filter(col("_size") > max_group_rows)
        ).attach(df, "left_semi")
        margin = min(2 / accuracy + 2 / max_group_rows, 0.5)
        bounds = percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy)
        bounds_df = large_groups_df.groupBy(*by).agg(bounds.alias("_ends"))
        low, high = col("_ends")[0], col("_ends")[1]
        is_within_bounds = low.isNull() | ((low < value) & (value < high))
        candidates_df = (
            self._per_group(bounds_df)
            .attach(df)
            .groupBy(*by, "_ends")
            .agg(
                count("*").alias("_size"),
                count_if(value <= low).alias("_below"),
                sort_array(collect_list(when(is_within_bounds, value))).alias(
                    "_inside"
                ),
            )
        )

        def value_at_rank(rank: Column) -> Column:
            index = rank - col("_below")
            return (
                when(index < 0, low)
                .when(index < size("_inside"), col("_inside")[index])
                .otherwise(high)
            )

        lower = value_at_rank(shiftright(col("_size") - 1, 1))
        upper = value_at_rank(shiftright("_size", 1))
        return self._per_group(
            checkpoint(
                candidates_df.select(
                    *by, (lower + (upper - lower) / 2).alias(f"median_{field}")
                )
            )
        )

    def _per_group(self, df: DataFrame) -> Dimension:
        """Wrap a table of at most two numbers per group as a dimension, reusing the size estimate of ``sizes``."""
        return replace(self.sizes, frame=df)
