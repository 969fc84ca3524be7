"""IQR outlier detection: values more than 1.5 IQR beyond a field's exact quartiles are outliers."""

import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from hearthline.functions.columns import any_flag, flag
from hearthline.operators.shaping import build_report
from hearthline.scaling.checkpoints import Snapshot, snapshot
from hearthline.scaling.joins import join_dimension
from hearthline.scaling.quantiles import exact_medians, exact_quantiles
from hearthline.sources.literals import create_local_dataframe

OUTLIER_FIELDS = ("close_price", "living_area", "days_on_market")
ANY_OUTLIER = "any_iqr_outlier_flag"
QUARTILES = (0.25, 0.75)
IQR_MULTIPLIER = 1.5


class Fence:
    """Lower and upper outlier bounds (Tukey's fences) derived from the first and third quartiles.

    The quartiles can be numbers or columns. Both are None for a field with no values.
    """

    def __init__(
        self,
        q1: float | Column | None,
        q3: float | Column | None,
        multiplier: float = IQR_MULTIPLIER,
    ) -> None:
        self.q1, self.q3 = q1, q3
        self.iqr = self.lower = self.upper = None
        if q1 is not None:
            self.iqr = q3 - q1
            self.lower, self.upper = (
                q1 - multiplier * self.iqr,
                q3 + multiplier * self.iqr,
            )

    def excludes(self, value: Column) -> Column:
        """Return whether ``value`` is strictly outside the bounds. False for nulls and values equal to a bound."""
        return flag((value < as_double(self.lower)) | (value > as_double(self.upper)))


Fences = Mapping[str, Fence]


def as_double(value: float | Column | None) -> Column:
    """Convert a :class:`Fence` statistic to a double column."""
    return lit(value).cast("double")


def flag_name(field: str) -> str:
    """Return the name of the outlier flag column for ``field``."""
    return f"{field}_outlier_flag"


def compute_fences(
    sales: DataFrame,
    fields: Sequence[str] = OUTLIER_FIELDS,
    multiplier: float = IQR_MULTIPLIER,
    row_bound: int | None = None,
) -> Fences:
    """Compute each field's fences over all ``sales``. They are collected as scalars, so applying them needs no join."""
    quartiles = exact_quantiles(sales, fields, QUARTILES, row_bound=row_bound).first()
    return {
        name: Fence(*(quartiles[name] or (None, None)), multiplier) for name in fields
    }


def is_outlier(fences: Fences) -> Column:
    """Return whether any field is outside its fences. The result is never null."""
    return any_flag(fence.excludes(col(name)) for name, fence in fences.items())


def with_outlier_flags(sales: DataFrame, fences: Fences) -> DataFrame:
    """Append an outlier flag for each field and the combined :data:`ANY_OUTLIER` flag."""
    flags = {
        flag_name(name): fence.excludes(col(name)) for name, fence in fences.items()
    }
    return sales.withColumns(flags).withColumn(ANY_OUTLIER, any_flag(flags))


def remove_outliers(
    sales: DataFrame,
    keep_columns: Sequence[str],
    fields: Sequence[str] = OUTLIER_FIELDS,
) -> Snapshot:
    """Build the analysis dataset: select ``keep_columns`` and ``fields``, then drop outliers without iterating.

    The sales are parsed once and checkpointed. The snapshot's row count is taken before filtering.
    """
    sales, row_count = snapshot(sales.select(*dict.fromkeys([*keep_columns, *fields])))
    return Snapshot(
        sales.filter(~is_outlier(compute_fences(sales, fields, row_bound=row_count))),
        row_count,
    )


def threshold_summary(sales: DataFrame, fences: Fences) -> DataFrame:
    """Return one row per field with its quartiles, fences and outlier count."""
    rows = [
        {
            "field_name": name,
            "q1": as_double(fence.q1),
            "q3": as_double(fence.q3),
            "iqr": as_double(fence.iqr),
            "lower_bound": as_double(fence.lower),
            "upper_bound": as_double(fence.upper),
            "outlier_rows": count_if(fence.excludes(col(name))),
        }
        for name, fence in fences.items()
    ]
    return build_report(sales, rows)


def before_and_after(
    sales: DataFrame, fences: Fences, row_bound: int | None = None
) -> DataFrame:
    """Compare the row count and each field's median before and after removing sales with any outlier."""
    is_inlier = ~is_outlier(fences)
    inlier_columns = {f"kept_{name}": when(is_inlier, col(name)) for name in fences}
    counts = [
        count("*").cast("double").alias("rows"),
        count_if(is_inlier).cast("double").alias("kept_rows"),
    ]
    values_df = sales.select(*fences).withColumns(inlier_columns)
    stats_df = exact_medians(
        values_df, values_df.columns, aggregates=counts, row_bound=row_bound
    )
    metric_columns = {"Dataset rows": ("rows", "kept_rows")}
    metric_columns |= {
        f"Median {name}": (f"median_{name}", f"median_kept_{name}") for name in fences
    }
    rows = [
        {
            "metric": metric,
            "before_filtering": col(before),
            "after_filtering": col(after),
        }
        for metric, (before, after) in metric_columns.items()
    ]
    return build_report(stats_df, rows)


def with_segment_outlier_flags(
    sales: DataFrame, group_by: str, fields: Sequence[str] = OUTLIER_FIELDS
) -> DataFrame:
    """Flag outliers within each group and append the group's fences as ``<field>_lower`` and ``<field>_upper``.

    ``sales`` is checkpointed, so select only the required columns first.
    """
    sales, row_count = snapshot(sales)
    aliases = {name: f"_{name}_quartiles" for name in fields}
    quartiles_df = exact_quantiles(
        sales, fields, QUARTILES, [group_by], row_bound=row_count
    ).withColumnsRenamed(aliases)
    fences = {
        name: Fence(col(alias)[0], col(alias)[1]) for name, alias in aliases.items()
    }
    flagged_df = with_outlier_flags(
        join_dimension(sales, quartiles_df, [group_by]), fences
    )
    return flagged_df.withColumns(_fence_bounds(fences)).drop(*aliases.values())


def trim_until_stable(
    sales: DataFrame, fields: Sequence[str] = OUTLIER_FIELDS
) -> DataFrame:
    """Remove outliers and recompute fences until convergence. Return one row per pass with its counts and fences."""
    rows_in, fences = zip(*_iter_trim_passes(sales, fields), strict=True)
    rows_out = [*rows_in[1:], rows_in[-1]]
    report = [
        (
            index + 1,
            row_count,
            row_count - rows_out[index],
            *_fence_bounds(fences[index]).values(),
        )
        for index, row_count in enumerate(rows_in)
    ]
    bounds_ddl = ", ".join(f"{name} double" for name in _fence_bounds(fences[0]))
    return create_local_dataframe(
        sales.sparkSession,
        report,
        f"round_no long, rows_in long, rows_removed long, {bounds_ddl}",
    )


def _iter_trim_passes(
    sales: DataFrame, fields: Sequence[str]
) -> Iterator[tuple[int, Fences]]:
    """Yield the row count and fences of each trimming pass.

    Each pass filters the same checkpoint by the tightest bounds so far, so the query plan does not grow.
    Iteration stops once every field's minimum and maximum are within its fences.
    """
    sales, row_count = snapshot(sales.select(*fields))
    lower, upper = dict.fromkeys(fields, -math.inf), dict.fromkeys(fields, math.inf)
    count_expr = count("*").alias("_rows")
    while True:
        remaining_df = sales.filter(
            ~any_flag(
                flag(~col(name).between(lower[name], upper[name])) for name in fields
            )
        )
        stats = exact_quantiles(
            remaining_df,
            fields,
            (0, *QUARTILES, 1),
            aggregates=[count_expr],
            row_bound=row_count,
        ).first()
        row_count, populated = stats["_rows"], [name for name in fields if stats[name]]
        fences = {
            name: Fence(*stats[name][1:3]) if name in populated else Fence(None, None)
            for name in fields
        }
        yield row_count, fences
        if not any(
            stats[name][0] < fences[name].lower or stats[name][-1] > fences[name].upper
            for name in populated
        ):
            return
        lower |= {name: max(lower[name], fences[name].lower) for name in populated}
        upper |= {name: min(upper[name], fences[name].upper) for name in populated}


def _fence_bounds(fences: Fences) -> dict:
    bounds = {}
    for name, fence in fences.items():
        bounds |= {f"{name}_lower": fence.lower, f"{name}_upper": fence.upper}
    return bounds
