"""Grid-based detection of contiguous areas with high sales density, regardless of county and district borders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, floor, min_by

from hearthline.functions.coordinates import usable_coordinates
from hearthline.operators.shaping import filter_without_pushdown
from hearthline.scaling.checkpoints import checkpoint_with_metrics
from hearthline.scaling.components import connected_components
from hearthline.scaling.joins import join_dimension

CELLS_PER_DEGREE = 64

# Edges are undirected, so four of the eight neighbour offsets cover every adjacent pair.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_hotspots(
    sales: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Return one row per cell with more sales than the mean non-empty cell, along with its hotspot.

    A hotspot is a connected component of dense cells, including diagonal neighbours. It is identified by
    the cell with the smallest (x, y).
    """
    x = col("cell_x")
    y = col("cell_y")
    cell_sales = col("cell_sales")
    cell_counts = (
        filter_without_pushdown(sales, usable_coordinates())
        .groupBy(
            floor(col("longitude") * cells_per_degree).alias("cell_x"),
            floor(col("latitude") * cells_per_degree).alias("cell_y"),
        )
        .agg(count("*").alias("cell_sales"))
    )
    cell_counts, totals = checkpoint_with_metrics(
        cell_counts, cells=count("*"), sales=F.sum(cell_sales)
    )
    dense_cells = cell_counts.filter(
        cell_sales * totals["cells"] > (totals["sales"] or 0)
    ).withColumn("node", _cell_id(x, y))

    neighbour_id = explode(
        array(*[_cell_id(x + dx, y + dy) for dx, dy in _NEIGHBOUR_OFFSETS])
    )
    edges = dense_cells.select("node", neighbour_id.alias("neighbour")).join(
        dense_cells.select(col("node").alias("neighbour")), "neighbour", "left_semi"
    )
    labelled_cells = dense_cells.join(
        connected_components(edges), "node", "left"
    ).withColumn("component", coalesce("component", "node"))
    hotspots = labelled_cells.groupBy("component").agg(
        min_by(x, "node").alias("hotspot_x"),
        min_by(y, "node").alias("hotspot_y"),
        count("*").alias("hotspot_cells"),
        F.sum(cell_sales).alias("hotspot_sales"),
    )
    return join_dimension(labelled_cells, hotspots, ["component"]).drop(
        "node", "component"
    )


def _cell_id(x: Column, y: Column) -> Column:
    """Pack cell coordinates into a unique id that sorts by x, then y."""
    return x * (1 << 32) + y
