"""Comparable sales: an exact spatial nearest-neighbour search within a time window.

Subjects (the sales being valued) are matched to candidate sales by an equi-join on grid cell and period.
Four optimizations keep that join linear:

* Where sales are dense, the search starts with a small radius. A subject with enough neighbours is
  resolved, and only the rest move on to a wider radius, or to the full one as soon as that is cheap enough.
* Sales with the same location and timestamp have the same comparables, so when cells are skewed they are
  deduplicated to one subject.
* In a hot cell, such as a town centre to which many sales are geocoded, periods come in several lengths
  and a subject joins on exactly those that tile its window. All sales at one location are equidistant and
  ties are broken by the smaller ``row_id``, so only the top N per location and period are needed as candidates.
* Distances round to whole metres, so the same holds for a cluster of locations centimetres apart. Only its
  top N per period are joined, and the limit is raised only for subjects that may still be missing smaller ids.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    get,
    lit,
    rint,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
)

from hearthline.functions.coordinates import (
    CALIFORNIA,
    EARTH_RADIUS_M,
    haversine_metres,
    usable_coordinates,
)
from hearthline.functions.dates import SECONDS_PER_DAY, epoch_seconds
from hearthline.operators.shaping import (
    union_by_name,
    filter_without_pushdown,
    filter_not_null,
)
from hearthline.scaling.checkpoints import checkpoint, checkpoint_with_metrics
from hearthline.scaling.joins import (
    Dimension,
    join_dimension,
    disable_broadcast,
    salted_join,
)
from hearthline.scaling.ordering import top_n_per_key
from hearthline.scaling.periods import (
    PERIOD_KEY,
    explode_containing_periods,
    explode_covering_periods,
)

RADIUS_GROWTH_FACTOR = 3
CANDIDATE_GROWTH_FACTOR = 8

_CELL_KEY = ["cell_x", "cell_y"]
_WINDOW_JOIN_KEY = [*_CELL_KEY, "period"]
_PERIOD_JOIN_KEY = [*_CELL_KEY, *PERIOD_KEY]
_LOCATION_TIME_COLUMNS = ["longitude", "latitude", "second"]
_SUBJECT_COLUMNS = ["row_id", *_LOCATION_TIME_COLUMNS, "living_area"]
_METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


@dataclass(frozen=True)
class SearchConfig:
    """Criteria for a comparable sale. The last four fields only tune the query plan and never change the result."""

    count: int = 5
    radius_m: int = 1600
    days: int = 180
    spots_per_cell: int = 64
    crowded_cell_sales: int = 1024
    comparisons_per_sale: int = 1024
    first_pile_offers: int = 16

    @property
    def window_seconds(self) -> int:
        """The length of the lookback window in which a sale's comparables must have closed."""
        return self.days * SECONDS_PER_DAY


DEFAULT_SEARCH_CONFIG = SearchConfig()

# Joins each subject to the candidates in its cell (as the ``other`` struct) that satisfy a condition.
JoinStrategy = Callable[[DataFrame, DataFrame, Column, SearchConfig], DataFrame]


def value_by_comparables(
    sales: DataFrame, search: SearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Value each geocoded, dated sale at the median price per square foot of its nearest earlier sales."""
    geocoded = filter_without_pushdown(sales, usable_coordinates()).withColumn(
        "second", epoch_seconds("close_date")
    )
    eligible = checkpoint(
        filter_not_null(geocoded, ["second", "price_per_sq_ft"]).select(
            *_SUBJECT_COLUMNS, "price_per_sq_ft"
        )
    )

    density = _compute_density_stats(eligible, search.radius_m, search)
    if density.fullest_cell <= search.crowded_cell_sales:
        with_comparables = _search_expanding_radii(
            eligible,
            eligible,
            _plan_search_radii(eligible, density, search),
            search,
            _join_by_window,
        )
    else:
        candidates = checkpoint(
            top_n_per_key(eligible, _LOCATION_TIME_COLUMNS, ["row_id"], search.count)
        )
        subjects = candidates.filter(col("rank") == 1)
        results = _search_expanding_radii(
            subjects,
            candidates,
            _plan_search_radii(candidates, density, search),
            search,
            _join_with_skew_split,
        )
        with_comparables = join_dimension(
            eligible,
            results.select(*_LOCATION_TIME_COLUMNS, "comparables"),
            _LOCATION_TIME_COLUMNS,
        )

    count = size("comparables")
    prices = sort_array("comparables.price_per_sq_ft")
    median = (
        get(prices, shiftright(count - 1, 1)) + get(prices, shiftright(count, 1))
    ) / 2
    return with_comparables.select(
        "row_id",
        count.cast("long").alias("comp_count"),
        get("comparables.row_id", 0).alias("nearest_row_id"),
        array_max("comparables.metres").alias("farthest_m"),
        median.alias("comp_price_per_sq_ft"),
        (median * col("living_area")).alias("comp_value"),
    )


def _compute_density_stats(sales: DataFrame, radius: int, search: SearchConfig) -> Row:
    """Return density statistics over all (cell, window) buckets.

    ``typical_spots`` is the mean number of distinct locations per bucket, weighted by that number.
    ``fullest_cell`` is the maximum number of sales in a bucket.
    """
    locations = sales.groupBy(
        "longitude", "latitude", _window_index(search).alias("period")
    ).count()
    cells = (
        locations.withColumns(_grid_cell_columns(radius))
        .groupBy(*_CELL_KEY, "period")
        .agg(F.count("*").alias("spots"), F.sum("count").alias("sales"))
    )
    weighted_mean = F.sum(F.pow("spots", 2)) / F.sum("spots")
    return (
        cells.agg(
            weighted_mean.alias("typical_spots"), F.max("sales").alias("fullest_cell")
        )
        .fillna(0)
        .first()
    )


def _plan_search_radii(
    sales: DataFrame, density: Row, search: SearchConfig
) -> list[int]:
    """Return ascending search radii, starting from one at which a typical location shares its cell with few others."""
    radii = [search.radius_m]
    while density.typical_spots > search.spots_per_cell and radii[0] > 0:
        # Each step divides the cell area by the growth factor squared, so at least this many steps are needed.
        steps = math.ceil(
            math.log(
                density.typical_spots / search.spots_per_cell, RADIUS_GROWTH_FACTOR**2
            )
        )
        radii = sorted(
            {
                *radii,
                *(
                    radii[0] // RADIUS_GROWTH_FACTOR**step
                    for step in range(1, steps + 1)
                ),
            }
        )
        density = _compute_density_stats(sales, radii[0], search)
    return radii


def _search_expanding_radii(
    subjects: DataFrame,
    sales: DataFrame,
    radii: list[int],
    search: SearchConfig,
    join_strategy: JoinStrategy,
) -> DataFrame:
    """Return ``subjects`` with their ``comparables``, each taken from the first radius that yields enough."""
    is_resolved = size("comparables") == search.count
    resolved_dfs = []
    for radius in radii[:-1]:
        if radius:
            results = _find_nearest_within_radius(
                subjects, sales, radius, search, join_strategy
            )
        else:
            results = _find_nearest_colocated(subjects, sales, search)
        results, remaining = checkpoint_with_metrics(
            results, rows=count_if(~is_resolved)
        )
        resolved_dfs.append(results.filter(is_resolved))
        subjects = results.filter(~is_resolved)
        if not remaining["rows"]:
            return union_by_name(resolved_dfs)
        if _is_full_radius_search_linear(subjects, sales, search):
            join_strategy = _join_with_salt
            break
    return union_by_name(
        [
            *resolved_dfs,
            _find_nearest_within_radius(
                subjects, sales, radii[-1], search, join_strategy
            ),
        ]
    )


def _is_full_radius_search_linear(
    subjects: DataFrame, sales: DataFrame, search: SearchConfig
) -> bool:
    """Return whether searching the full radius for ``subjects`` takes a number of comparisons linear in the sales."""
    subject_buckets, candidate_buckets = _bucket_by_window(
        *_assign_grid_cells(subjects, sales, search.radius_m), search
    )
    tagged_keys = subject_buckets.select(
        *_WINDOW_JOIN_KEY, lit(True).alias("asks")
    ).union(candidate_buckets.select(*_WINDOW_JOIN_KEY, lit(False)))
    key_counts = tagged_keys.groupBy(*_WINDOW_JOIN_KEY).agg(
        count_if("asks").alias("asks"), count_if(~tagged_keys.asks).alias("offers")
    )
    is_within_budget = (
        F.sum(col("asks").cast("double") * col("offers"))
        <= F.sum("offers") * search.comparisons_per_sale
    )
    return key_counts.agg(is_within_budget).first()[0]


def _assign_grid_cells(
    subjects: DataFrame, sales: DataFrame, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Explode each subject to all grid cells within ``radius``, and assign each sale to its own cell."""
    lon_delta, lat_delta = _radius_to_degrees(radius)
    subject_cells = (
        subjects.select("row_id", *_LOCATION_TIME_COLUMNS)
        .withColumn(
            "cell_x", explode(_cell_indices_in_range(col("longitude"), lon_delta))
        )
        .withColumn(
            "cell_y", explode(_cell_indices_in_range(col("latitude"), lat_delta))
        )
    )
    return subject_cells, sales.withColumns(_grid_cell_columns(radius))


def _find_nearest_within_radius(
    subjects: DataFrame,
    sales: DataFrame,
    radius: int,
    search: SearchConfig,
    join_strategy: JoinStrategy,
) -> DataFrame:
    """Return ``subjects`` with the sorted array of their nearest ``comparables`` within ``radius`` metres."""
    pairs = join_strategy(
        *_assign_grid_cells(subjects, sales, radius),
        _candidate_join_condition(radius, search),
        search
    )
    return _nearest_among(pairs, subjects, radius, search)


def _find_nearest_colocated(
    subjects: DataFrame, sales: DataFrame, search: SearchConfig
) -> DataFrame:
    """Handle the zero-radius case of :func:`_find_nearest_within_radius`, where ``row_id`` alone sets the ranking.

    Each cell and period is truncated to its smallest ids. A subject's candidates are complete below its cutoff, the
    smallest id truncated from any of its periods. If that yields too few comparables, it is retried with a higher limit.
    """
    second = col("second")
    candidate_limit = search.first_pile_offers
    resolved_dfs = []
    while True:
        subject_cells, candidate_cells = _assign_grid_cells(subjects, sales, 0)
        subject_periods = explode_covering_periods(
            subject_cells, second - search.window_seconds, second
        )
        matching_candidates = join_dimension(
            explode_containing_periods(candidate_cells, second),
            subject_periods.select(*_PERIOD_JOIN_KEY).distinct(),
            _PERIOD_JOIN_KEY,
            "left_semi",
        )
        top_candidates = checkpoint(
            top_n_per_key(
                matching_candidates, _PERIOD_JOIN_KEY, ["row_id"], candidate_limit + 1
            )
        )
        period_cutoffs = top_candidates.filter(col("rank") > candidate_limit).select(
            *_PERIOD_JOIN_KEY, col("row_id").alias("unseen")
        )
        truncated_periods = join_dimension(
            subject_periods, period_cutoffs, _PERIOD_JOIN_KEY, "inner"
        )
        subject_cutoffs = checkpoint(
            truncated_periods.groupBy("row_id").agg(F.min("unseen").alias("unseen"))
        )

        subject_periods = subject_periods.join(
            disable_broadcast(subject_cutoffs), "row_id", "left"
        )
        is_below_cutoff = col("unseen").isNull() | (col("other.row_id") < col("unseen"))
        candidates = top_candidates.select(*_PERIOD_JOIN_KEY, _candidate_struct())
        pairs = salted_join(
            subject_periods,
            candidates,
            _PERIOD_JOIN_KEY,
            condition=is_below_cutoff & _candidate_join_condition(0, search),
        )
        results = _nearest_among(pairs, subjects, 0, search).join(
            disable_broadcast(subject_cutoffs), "row_id", "left"
        )
        needs_retry = col("unseen").isNotNull() & (size("comparables") < search.count)
        results, remaining = checkpoint_with_metrics(
            results, rows=count_if(needs_retry)
        )
        resolved_dfs.append(results.filter(~needs_retry).drop("unseen"))
        if not remaining["rows"]:
            return union_by_name(resolved_dfs)
        subjects = results.filter(needs_retry)
        candidate_limit = candidate_limit * CANDIDATE_GROWTH_FACTOR


def _candidate_join_condition(radius: int, search: SearchConfig) -> Column:
    lon_delta, lat_delta = _radius_to_degrees(radius)
    return (
        (col("second") - col("other.second")).between(1, search.window_seconds)
        & (F.abs(col("longitude") - col("other.longitude")) <= lon_delta)
        & (F.abs(col("latitude") - col("other.latitude")) <= lat_delta)
    )


def _nearest_among(
    pairs: DataFrame, subjects: DataFrame, radius: int, search: SearchConfig
) -> DataFrame:
    """Return ``subjects`` with the nearest ``comparables`` among their ``other`` candidates in ``pairs``."""
    metres = haversine_metres(
        *map(col, ("longitude", "latitude", "other.longitude", "other.latitude"))
    )
    pairs = pairs.select(
        col("row_id").alias("subject"),
        rint(metres).cast("long").alias("metres"),
        "other.row_id",
        "other.price_per_sq_ft",
    )
    within_radius = filter_without_pushdown(pairs, col("metres") <= radius)
    nearest = (
        top_n_per_key(within_radius, ["subject"], ["metres", "row_id"], search.count)
        .groupBy("subject")
        .agg(
            sort_array(
                collect_list(struct("metres", "row_id", "price_per_sq_ft"))
            ).alias("comparables")
        )
        .withColumnRenamed("subject", "row_id")
    )
    results = subjects.select(*_SUBJECT_COLUMNS).join(
        disable_broadcast(nearest), "row_id", "left"
    )
    return results.withColumn("comparables", coalesce("comparables", array()))


def _bucket_by_window(
    subject_cells: DataFrame, candidate_cells: DataFrame, search: SearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Bucket both join sides into window-length periods, two of which cover a subject's lookback window."""
    window_index = _window_index(search)
    subject_buckets = subject_cells.withColumn(
        "period", explode(array(window_index - 1, window_index))
    )
    return subject_buckets, candidate_cells.select(
        *_CELL_KEY, window_index.alias("period"), _candidate_struct()
    )


def _join_by_window(
    subject_cells: DataFrame,
    candidate_cells: DataFrame,
    condition: Column,
    search: SearchConfig,
) -> DataFrame:
    """Join on the buckets of :func:`_bucket_by_window`. Use when there are no hot cells."""
    subject_buckets, candidate_buckets = _bucket_by_window(
        subject_cells, candidate_cells, search
    )
    return subject_buckets.join(
        disable_broadcast(candidate_buckets), _WINDOW_JOIN_KEY
    ).filter(condition)


def _join_with_salt(
    subject_cells: DataFrame,
    candidate_cells: DataFrame,
    condition: Column,
    search: SearchConfig,
) -> DataFrame:
    """Join on the buckets of :func:`_bucket_by_window` with salting. Use when hot cells have few subjects."""
    return salted_join(
        *_bucket_by_window(subject_cells, candidate_cells, search),
        _WINDOW_JOIN_KEY,
        condition=condition
    )


def _join_with_skew_split(
    subject_cells: DataFrame,
    candidate_cells: DataFrame,
    condition: Column,
    search: SearchConfig,
) -> DataFrame:
    """Join hot cells on periods that tile the window, and all other cells with :func:`_join_by_window`."""
    bucket_counts = candidate_cells.groupBy(*_CELL_KEY, _window_index(search)).count()
    hot_cells = Dimension.measure(
        bucket_counts.filter(col("count") > search.crowded_cell_sales)
        .select(*_CELL_KEY)
        .distinct(),
        _CELL_KEY,
    )
    if hot_cells.is_empty:
        return _join_by_window(subject_cells, candidate_cells, condition, search)

    second = col("second")
    subject_periods = explode_covering_periods(
        hot_cells.attach(subject_cells, "left_semi"),
        second - search.window_seconds,
        second,
    )
    candidate_periods = explode_containing_periods(
        hot_cells.attach(candidate_cells, "left_semi"), second
    )
    matching_candidates = join_dimension(
        candidate_periods,
        subject_periods.select(*_PERIOD_JOIN_KEY).distinct(),
        _PERIOD_JOIN_KEY,
        "left_semi",
    )
    top_per_location = top_n_per_key(
        matching_candidates,
        [*_PERIOD_JOIN_KEY, "longitude", "latitude"],
        ["row_id"],
        search.count,
    )
    hot_pairs = salted_join(
        subject_periods,
        checkpoint(top_per_location.select(*_PERIOD_JOIN_KEY, _candidate_struct())),
        _PERIOD_JOIN_KEY,
        condition=condition,
    )
    subject_cells = hot_cells.attach(subject_cells, "left_anti")
    candidate_cells = hot_cells.attach(candidate_cells, "left_anti")
    return union_by_name(
        [hot_pairs, _join_by_window(subject_cells, candidate_cells, condition, search)]
    )


def _candidate_struct() -> Column:
    return struct("row_id", *_LOCATION_TIME_COLUMNS, "price_per_sq_ft").alias("other")


def _window_index(search: SearchConfig) -> Column:
    return floor(col("second") / search.window_seconds)


def _radius_to_degrees(radius: int) -> tuple[float, float]:
    """Return upper bounds on the longitude and latitude deltas of a distance that rounds to ``radius``."""
    lat_delta = 1.001 * (radius + 0.5) / _METRES_PER_DEGREE
    return lat_delta / math.cos(math.radians(CALIFORNIA.north)), lat_delta


def _grid_cell_columns(radius: int) -> dict[str, Column]:
    lon_delta, lat_delta = _radius_to_degrees(radius)
    return {
        "cell_x": _cell_index(col("longitude"), lon_delta),
        "cell_y": _cell_index(col("latitude"), lat_delta),
    }


def _cell_indices_in_range(degrees: Column, delta: float) -> Column:
    return sequence(
        _cell_index(degrees - delta, delta), _cell_index(degrees + delta, delta)
    )


def _cell_index(degrees: Column, delta: float) -> Column:
    return floor(degrees / (2 * delta))
