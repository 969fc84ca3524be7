"""Point-in-polygon and nearest-polygon lookups, implemented as equi-joins on a grid index.

A layer's edges are assigned to the grid cells where they can affect the result, and each cell is aggregated
into a single row. Each point falls in exactly one cell, so the join does not duplicate points or require
re-aggregation. When the cells are broadcast, the points are not shuffled at all, however skewed they are.

*Shapes* are rows with a ``shape`` id and repaired ``rings``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from hearthline.functions.columns import built_once
from hearthline.functions.polygons import distance_to_edge, make_edge, contains_point
from hearthline.scaling.joins import Dimension
from hearthline.settings import get_polygon_grid_rows

MATCHES, NEARBY = "_matches", "_nearby"

# Containment depends only on edges that span the point's y coordinate, so its cells are wide and short.
CONTAINMENT_GRID_COLUMNS = 8
PROXIMITY_GRID_SHAPE = (128, 128)


class Extent(NamedTuple):
    """The bounding box in which points are expected."""

    min_x: Column | float
    min_y: Column | float
    max_x: Column | float
    max_y: Column | float


class Grid(NamedTuple):
    """A uniform grid over an extent. Coordinates outside it are clamped to the border cells and still match."""

    extent: Extent
    columns: int
    rows: int

    def column_of(self, x: Column) -> Column:
        """Return the index of the grid column containing ``x``."""
        return _cell_index(x, self.extent.min_x, self.extent.max_x, self.columns)

    def row_of(self, y: Column) -> Column:
        """Return the index of the grid row containing ``y``."""
        return _cell_index(y, self.extent.min_y, self.extent.max_y, self.rows)

    def each_column(self, min_x: Column, max_x: Column) -> Column:
        """Explode the range from ``min_x`` to ``max_x`` into the grid column indices it covers."""
        return explode(sequence(self.column_of(min_x), self.column_of(max_x)))

    def each_row(self, min_y: Column, max_y: Column) -> Column:
        """Explode the range from ``min_y`` to ``max_y`` into the grid row indices it covers."""
        return explode(sequence(self.row_of(min_y), self.row_of(max_y)))

    def partition_by_row(self, edges: DataFrame) -> DataFrame:
        """Repartition ``edges`` by ``_row``. This is the only shuffle needed to build the cells."""
        return edges.repartition(
            min(self.rows, edges.sparkSession.sparkContext.defaultParallelism), "_row"
        )


def with_enclosing_shapes(
    points: DataFrame,
    x: Column,
    y: Column,
    shapes: DataFrame,
    label: Column,
    extent: Extent,
    layer_keys: Sequence[str] = (),
) -> DataFrame:
    """Append :data:`MATCHES`: the ``label`` of every shape containing the point, or an empty array if ``x`` is null.

    Points on a boundary or in a hole are not contained. ``layer_keys`` are additional join keys, so a point is
    tested only against shapes with the same values in those columns.
    """
    grid = Grid(
        extent, CONTAINMENT_GRID_COLUMNS, get_polygon_grid_rows(shapes.sparkSession)
    )
    fragments = (
        _explode_edges(shapes, label, layer_keys)
        .withColumn("_row", grid.each_row(col("edge.y1"), col("edge.y2")))
        .transform(grid.partition_by_row)
        .groupBy(*layer_keys, "_row", "shape", "label")
        .agg(
            F.min("west").alias("west"),
            F.max("east").alias("east"),
            collect_list("edge").alias("edges"),
        )
        .withColumn("_column", grid.each_column(col("west"), col("east")))
        .drop("shape")
    )
    joined_df = _join_cell_fragments(points, x, y, fragments, grid, layer_keys)
    return joined_df.withColumn(MATCHES, _enclosing_labels()).drop(
        "_x", "_y", "_pieces"
    )


def with_nearby_shapes(
    points: DataFrame,
    x: Column,
    y: Column,
    shapes: DataFrame,
    label: Column,
    extent: Extent,
    radius: float,
) -> DataFrame:
    """Append :data:`NEARBY`: a ``struct<distance, label>`` for each label with an edge within ``radius``."""
    grid = Grid(extent, *PROXIMITY_GRID_SHAPE)
    margin = _beyond(radius)
    fragments = (
        _explode_edges(shapes, label, ())
        .withColumn(
            "_row", grid.each_row(col("edge.y1") - margin, col("edge.y2") + margin)
        )
        .transform(grid.partition_by_row)
        .withColumn(
            "_column", grid.each_column(col("west") - margin, col("east") + margin)
        )
        .groupBy("_row", "_column", "label")
        .agg(collect_list("edge").alias("edges"))
    )
    joined_df = _join_cell_fragments(points, x, y, fragments, grid, ())
    return joined_df.withColumn(NEARBY, _nearby_labels(radius)).drop(
        "_x", "_y", "_pieces"
    )


def _explode_edges(
    shapes: DataFrame, label: Column, layer_keys: Sequence[str]
) -> DataFrame:
    id_columns = [*layer_keys, "shape", "label"]
    # explode_outer prevents the optimizer from inferring a filter that would repair each shape a second time.
    rings = shapes.withColumn("label", label).select(
        *id_columns, explode_outer("rings").alias("ring")
    )
    end_vertices = rings.select("*", posexplode("ring").alias("index", "end")).filter(
        col("index") > 0
    )
    return end_vertices.select(
        *id_columns, _edge_from_previous_vertex().alias("edge")
    ).withColumns(
        {"west": least("edge.x1", "edge.x2"), "east": greatest("edge.x1", "edge.x2")}
    )


def _join_cell_fragments(
    points: DataFrame,
    x: Column,
    y: Column,
    fragments: DataFrame,
    grid: Grid,
    layer_keys: Sequence[str],
) -> DataFrame:
    """Append each point's ``_x`` and ``_y``, and the shape fragments in its grid cell as ``_pieces``."""
    join_keys = [*layer_keys, "_row", "_column"]
    fragment = struct(*[name for name in fragments.columns if name not in join_keys])
    cells = Dimension.measure(
        fragments.groupBy(*join_keys).agg(collect_list(fragment).alias("_pieces")),
        join_keys,
    )
    cell_keys = {
        "_row": grid.row_of(col("_y")),
        "_column": when(col("_x").isNotNull(), grid.column_of(col("_x"))),
    }
    return cells.attach(
        points.withColumns({"_x": x, "_y": y}).withColumns(cell_keys)
    ).drop(*cell_keys)


@built_once
def _edge_from_previous_vertex() -> Column:
    return make_edge(get("ring", col("index") - 1), col("end"))


@built_once
def _enclosing_labels() -> Column:
    x, y = col("_x"), col("_y")

    def encloses_point(fragment: Column) -> Column:
        return (
            (x > fragment["west"])
            & (x < fragment["east"])
            & contains_point(fragment["edges"], x, y)
        )

    return coalesce(F.filter("_pieces", encloses_point)["label"], array())


@built_once
def _nearby_labels(radius: float) -> Column:
    x = col("_x")
    y = col("_y")
    margin = _beyond(radius)

    def distance_if_close(edge: Column) -> Column:
        in_y_range = (y + margin >= edge["y1"]) & (y - margin <= edge["y2"])
        in_x_range = (x + margin >= least(edge["x1"], edge["x2"])) & (
            x - margin <= greatest(edge["x1"], edge["x2"])
        )
        return when(in_y_range & in_x_range, distance_to_edge(edge, x, y))

    def to_candidate(fragment: Column) -> Column:
        min_distance = array_min(transform(fragment["edges"], distance_if_close))
        return struct(min_distance.alias("distance"), fragment["label"].alias("label"))

    return coalesce(
        F.filter(transform("_pieces", to_candidate), lambda c: c["distance"] <= radius),
        array(),
    )


def _beyond(radius: float) -> float:
    """Add a small tolerance to ``radius`` so that floating-point error cannot exclude an edge just within it."""
    return radius * (1 + 1e-6)


def _cell_index(
    value: Column, low: Column | float, high: Column | float, num_cells: int
) -> Column:
    position = (value - low) * (num_cells / (high - low))
    return greatest(least(position, lit(num_cells - 1.0)), lit(0.0)).cast("int")
