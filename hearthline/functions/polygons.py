"""Planar polygon operations on nested array columns.

*Polygons* are GeoJSON MultiPolygon coordinates (polygon, ring, vertex, ordinate). A *ring* is an array
of ``struct<x, y>``. An *edge* is a ``struct<x1, y1, x2, y2>`` normalised so that ``y1 <= y2``, which makes
results independent of a ring's winding order and starting vertex.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    exists,
    flatten,
    forall,
    from_json,
    get,
    get_json_object,
    greatest,
    hypot,
    least,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from hearthline.functions.columns import ColumnOrName, built_once, column, flag
from hearthline.functions.parsing import is_finite

_RINGS_TYPE = "array<array<array<double>>>"


def geometry_type(geometry_json: ColumnOrName) -> Column:
    """Extract the ``type`` member of a GeoJSON geometry."""
    return get_json_object(column(geometry_json), "$.type")


@built_once
def parse_polygons(geometry_json: ColumnOrName) -> Column:
    """Parse a GeoJSON Polygon or MultiPolygon into polygons. Other types and malformed input return null."""
    text = column(geometry_json)
    geom_type = geometry_type(text)
    polygon_coords = from_json(text, f"coordinates {_RINGS_TYPE}")["coordinates"]
    multipolygon_coords = from_json(text, f"coordinates array<{_RINGS_TYPE}>")[
        "coordinates"
    ]
    parsed = when(geom_type == "Polygon", array(polygon_coords)).when(
        geom_type == "MultiPolygon", multipolygon_coords
    )

    def null_if_invalid(polygons: Column) -> Column:
        vertices = flatten(flatten(polygons))
        return when(
            forall(vertices, lambda v: is_finite(get(v, 0)) & is_finite(get(v, 1))),
            polygons,
        )

    return _let(parsed, null_if_invalid)


@built_once
def listed_rings(polygons: ColumnOrName) -> Column:
    """Return all rings of ``polygons``, including holes, in source order and without repair."""

    def to_point(vertex: Column) -> Column:
        return struct(vertex[0].alias("x"), vertex[1].alias("y"))

    return transform(flatten(column(polygons)), lambda ring: transform(ring, to_point))


@built_once
def proper_rings(rings: ColumnOrName) -> Column:
    """Deduplicate consecutive vertices and drop degenerate rings with fewer than three distinct vertices."""

    def drop_repeated_vertices(ring: Column) -> Column:
        return F.filter(
            ring, lambda vertex, index: ~vertex.eqNullSafe(get(ring, index - 1))
        )

    def has_three_distinct_vertices(ring: Column) -> Column:
        return exists(
            ring, lambda vertex: (vertex != get(ring, 0)) & (vertex != get(ring, 1))
        )

    return F.filter(
        transform(column(rings), drop_repeated_vertices), has_three_distinct_vertices
    )


def is_open(ring: Column) -> Column:
    """Check whether a ring's first and last vertices differ."""
    return ring[0] != element_at(ring, -1)


@built_once
def repair_rings(rings: ColumnOrName) -> Column:
    """Apply :func:`proper_rings` and close open rings. Self-intersections are left to :func:`contains_point`."""

    def close_ring(ring: Column) -> Column:
        return when(is_open(ring), concat(ring, array(ring[0]))).otherwise(ring)

    return transform(proper_rings(rings), close_ring)


def make_edge(start: Column, end: Column) -> Column:
    """Build the normalised edge between two vertices."""
    return when(start["y"] <= end["y"], _edge_struct(start, end)).otherwise(
        _edge_struct(end, start)
    )


def edge_lengths(rings: ColumnOrName) -> Column:
    """Return the length of every edge in ``rings``, which must be closed."""

    def ring_edge_lengths(ring: Column) -> Column:
        end_vertices = F.slice(ring, 2, size(ring))
        return transform(
            end_vertices,
            lambda end, i: hypot(end["x"] - ring[i]["x"], end["y"] - ring[i]["y"]),
        )

    return flatten(transform(column(rings), ring_edge_lengths))


def contains_point(edges: Column, x: Column, y: Column) -> Column:
    """Test point-in-polygon by casting a ray to the right (even-odd rule). Boundary points count as outside.

    ``edges`` only needs to contain the edges whose y range includes the point's ``y``.
    """

    def update_parity(inside: Column, edge: Column) -> Column:
        x1 = edge["x1"]
        y1 = edge["y1"]
        x2 = edge["x2"]
        y2 = edge["y2"]
        cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        # A point on the edge falls through to null, which propagates through the remaining edges.
        return (
            when((y < y1) | (y > y2) | (x > greatest(x1, x2)), inside)
            .when((x < least(x1, x2)) | (cross_product > 0), inside != (y < y2))
            .when(cross_product < 0, inside)
        )

    return flag(aggregate(edges, lit(False), update_parity))


def distance_to_edge(edge: Column, x: Column, y: Column) -> Column:
    """Return the shortest planar distance from a point to an edge."""
    edge_dx = edge["x2"] - edge["x1"]
    edge_dy = edge["y2"] - edge["y1"]
    point_dx = x - edge["x1"]
    point_dy = y - edge["y1"]
    projection = try_divide(
        point_dx * edge_dx + point_dy * edge_dy, edge_dx * edge_dx + edge_dy * edge_dy
    )
    clamped_projection = least(greatest(projection, lit(0.0)), lit(1.0))
    return hypot(
        point_dx - clamped_projection * edge_dx, point_dy - clamped_projection * edge_dy
    )


def _edge_struct(low: Column, high: Column) -> Column:
    return struct(
        low["x"].alias("x1"),
        low["y"].alias("y1"),
        high["x"].alias("x2"),
        high["y"].alias("y2"),
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, binding ``value`` to a lambda variable so that it is evaluated only once."""
    return transform(array(value), func)[0]
