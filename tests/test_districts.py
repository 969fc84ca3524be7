"""Tests for polygon repair and grid-based spatial joins, checked against exact-arithmetic geometry."""

import json
import logging
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from hearthline.errors import QualityGateError
from hearthline.functions import polygons
from hearthline.operators import districts
from hearthline.operators.spatial import Extent, with_enclosing_shapes
from hearthline.sources.literals import create_local_dataframe
from hearthline.sources.tables import table_schema
from tests.awkward_tables import islands, polygon, square
from tests.support import collect_tuples


def features(spark, *feature_specs):
    rows = [
        (feature_id, district_type, name, json.dumps(geometry))
        for feature_id, (district_type, name, geometry) in enumerate(feature_specs)
    ]
    return create_local_dataframe(spark, rows, table_schema("district_features"))


def homes(spark, *points):
    return create_local_dataframe(spark, points, "longitude double, latitude double")


def is_point_in_polygon(x, y, rings):
    """Apply the even-odd rule in exact arithmetic, casting a vertical ray (the library casts a horizontal one)."""
    crossings = 0
    for ring in (ring for ring in rings if len(set(map(tuple, ring))) >= 3):
        for start, end in zip(ring, [*ring[1:], ring[0]], strict=True):
            (x1, y1), (x2, y2) = sorted([start, end])
            if x1 == x2 == x and y1 <= y <= y2:
                return False
            if x1 < x2 and x1 <= x <= x2:
                edge_y = y1 + Fraction(y2 - y1, x2 - x1) * (Fraction(x) - x1)
                if edge_y == y:
                    return False
                crossings += x < x2 and edge_y > y
    return crossings % 2 == 1


def test_grid_join_matches_brute_force(spark, either_plan):
    rng = random.Random(5)
    shapes = [
        [
            [[rng.randrange(13), rng.randrange(13)] for _ in range(rng.randrange(1, 9))]
            for _ in range(3)
        ]
        for _ in range(12)
    ]
    points = [(x / 2, y / 2) for x in range(-1, 26) for y in range(-1, 26)]
    features_df = features(
        spark,
        *[("Any", "Any", rng.choice([polygon, islands])(*rings)) for rings in shapes]
    )
    matched_df = with_enclosing_shapes(
        homes(spark, *points),
        col("longitude"),
        col("latitude"),
        districts.parse_district_shapes(features_df),
        col("feature_id"),
        Extent(2, 2, 10, 10),
    )
    assert {
        (x, y): sorted(feature_ids) for x, y, feature_ids in collect_tuples(matched_df)
    } == {
        point: [
            feature_id
            for feature_id, rings in enumerate(shapes)
            if is_point_in_polygon(*point, rings)
        ]
        for point in points
    }


def test_repair_fixes_open_and_degenerate_rings_and_is_idempotent(spark):
    open_ring = [[0, 0], [0, 0], [3, 0], [3, 4]]
    features_df = features(
        spark,
        (
            "Unified",
            "A",
            polygon(open_ring, square(1, 1, 1), [[5, 5], [6, 6], [5, 5]], []),
        ),
    )
    repaired_df = districts.describe_repairs(
        districts.select_named_districts(features_df)
    )
    is_idempotent = polygons.repair_rings("rings") == col("rings")
    assert collect_tuples(repaired_df, *repaired_df.columns[-5:], is_idempotent) == [
        (2, 2, 1, 7, 16.0, True)
    ]


def test_same_name_matches_are_deduplicated_and_ambiguous_matches_fail_quality_gate(
    spark,
):
    features_df = features(
        spark,
        ("Unified", "B", polygon(square(-120, 35, 2))),
        ("Unified", "B", polygon(square(-120, 35, 1))),
        ("Unified", "A", polygon(square(-119, 36, 1))),
        ("High", "C", polygon(square(-120, 35, 2))),
    )
    unambiguous_point = (-119.5, 35.5)
    ambiguous_point = (-118.5, 36.5)
    assigned_df = districts.with_district(
        homes(spark, unambiguous_point, ambiguous_point, (None, 35.5)),
        districts.select_named_districts(features_df),
    )
    assert collect_tuples(assigned_df, "district_name", "name_count") == [
        ("B", 1),
        ("A", 2),
        (None, 0),
    ]
    districts.require_unambiguous(homes(spark, unambiguous_point), features_df)
    districts.require_unambiguous(homes(spark, ambiguous_point), features_df, "High")
    with pytest.raises(
        QualityGateError, match="1 homes lie in differently named Unified"
    ):
        districts.require_unambiguous(
            homes(spark, unambiguous_point, ambiguous_point), features_df
        )


def test_row_count_mismatch_fails_quality_gate():
    with pytest.raises(QualityGateError, match="5 rows into 6"):
        districts.require_same_row_count(5, 6)


def test_nearest_district_respects_max_distance_and_breaks_ties_by_name(
    spark, either_plan
):
    features_df = features(
        spark,
        ("Unified", "West", polygon(square(-120, 35, 1), square(-119.75, 35.25, 0.25))),
        ("Unified", "East", polygon(square(-119, 35, 1))),
    )
    expected = {
        (-119.0, 35.5): ("East", 0.0),
        (-119.74, 35.4): ("West", pytest.approx(0.01)),
        (-120.024, 34.968): ("West", pytest.approx(0.04)),
        (-120.04, 34.96): (None, None),
    }
    nearest_df = districts.find_nearest_districts(
        homes(spark, *expected, (-118.5, 35.5)),
        districts.select_named_districts(features_df),
    )
    assert {row[:2]: row[2:] for row in collect_tuples(nearest_df)} == expected
