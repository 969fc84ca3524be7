"""Segment sales into submarkets with k-means clustering on location, price and size.

MLlib's k-means initializes from a sample that depends on partitioning. To be deterministic, this implementation
samples points by hash and quantizes their coordinates to integers, whose sums do not depend on row order.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
    stddev_pop,
    xxhash64,
)

from hearthline.functions.coordinates import usable_coordinates
from hearthline.scaling.checkpoints import checkpoint, checkpoint_with_metrics

CLUSTER_FEATURES = ("latitude", "longitude", "close_price", "living_area")
NUM_SUBMARKETS = 8
# Convergence tolerance (the largest centroid shift, in standard deviations) and iteration limit.
SETTLED_SHIFT, MAX_PASSES = 0.02, 100
# Initial centroids come from the best of several runs on a sample of this size. Later iterations scan all sales.
INIT_SAMPLE_SIZE = 4096

_QUANTIZATION_SCALE = 10_000
_NUM_INITS = 5


def with_submarket(
    sales: DataFrame, num_clusters: int = NUM_SUBMARKETS, seed: int = 1
) -> DataFrame:
    """Filter to sales with all :data:`CLUSTER_FEATURES` and add ``submarket``. Features are weighted equally."""
    stat_exprs = {f"{name}_mean": avg(name) for name in CLUSTER_FEATURES}
    stat_exprs |= {f"{name}_spread": stddev_pop(name) for name in CLUSTER_FEATURES}
    complete_sales = sales.filter(usable_coordinates()).dropna(
        subset=list(CLUSTER_FEATURES)
    )
    complete_sales, stats = checkpoint_with_metrics(complete_sales, **stat_exprs)
    non_constant_features = [
        name for name in CLUSTER_FEATURES if stats[f"{name}_spread"]
    ]
    if not non_constant_features:
        return complete_sales.withColumn("submarket", lit(0).cast("long"))

    def standardize(name: str) -> Column:
        # Round to 8 significant digits, because the last digits of a floating-point sum depend on row order.
        mean, stddev = (
            float(f"{stats[f'{name}_{stat}']:.8g}") for stat in ("mean", "spread")
        )
        return F.round((col(name) - mean) / stddev * _QUANTIZATION_SCALE).cast("long")

    scaled_cols = [f"_axis_{name}" for name in non_constant_features]
    points = checkpoint(
        complete_sales.withColumns(
            dict(zip(scaled_cols, map(standardize, non_constant_features), strict=True))
        )
    )
    init_sample = (
        points.select(*scaled_cols)
        .orderBy(xxhash64(lit(seed), *scaled_cols), *scaled_cols)
        .take(INIT_SAMPLE_SIZE)
    )
    centroids = _initial_centroids(
        np.array(init_sample, np.float64), num_clusters, np.random.default_rng(seed)
    )
    for _ in range(MAX_PASSES):
        previous_centroids = centroids.copy()
        cluster_totals = points.groupBy(_nearest_centroid(centroids, scaled_cols)).agg(
            count("*"), *map(F.sum, scaled_cols)
        )
        for cluster_id, row_count, *sums in cluster_totals.collect():
            centroids[cluster_id] = np.divide(sums, row_count)
        if (
            np.linalg.norm(centroids - previous_centroids, axis=1).max()
            <= SETTLED_SHIFT * _QUANTIZATION_SCALE
        ):
            break
    return points.withColumn(
        "submarket", _nearest_centroid(centroids, scaled_cols)
    ).drop(*scaled_cols)


def summarize_submarkets(clustered_sales: DataFrame) -> DataFrame:
    """Return each submarket's sales count and centroid, in the original feature units."""
    feature_means = [avg(name).alias(f"mean_{name}") for name in CLUSTER_FEATURES]
    return clustered_sales.groupBy("submarket").agg(
        count("*").alias("sold_records"), *feature_means
    )


def _nearest_centroid(centroids: np.ndarray, scaled_cols: list[str]) -> Column:
    """Return the index of each row's nearest centroid, breaking ties by lowest index."""
    squared_diffs = [
        [
            f"pow({name} - {value:.3f}D, 2)"
            for name, value in zip(scaled_cols, centroid, strict=True)
        ]
        for centroid in centroids
    ]
    distances = expr(
        f"array({', '.join(' + '.join(terms) for terms in squared_diffs)})"
    )
    return array_position(distances, array_min(distances)) - 1


def _initial_centroids(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the centroids of the lowest-inertia k-means++ run, at most one per distinct point."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = points[[rng.integers(len(points))]]
        while (
            len(centroids) < num_clusters
            and (min_sq_distances := squared_distances(centroids).min(axis=1)).any()
        ):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        assignments = None
        while not np.array_equal(
            assignments, assignments := squared_distances(centroids).argmin(axis=1)
        ):
            for cluster_id in np.unique(assignments):
                centroids[cluster_id] = points[assignments == cluster_id].mean(axis=0)
        return centroids

    return min(
        (run_kmeans() for _ in range(_NUM_INITS)),
        key=lambda centroids: squared_distances(centroids).min(axis=1).sum(),
    )
