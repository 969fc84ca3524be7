"""Parse school district geometries, assign homes to districts with a spatial join, and validate the result.

*Features* are rows with ``district_type``, ``district_name``, ``geometry_json`` and a ``feature_id`` or
``feature_no``. Their coordinates are WGS84 degrees unless they have a ``crs`` column. *Homes* have typed
``latitude`` and ``longitude`` columns; those outside the market's bounding box match no district.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_min,
    array_size,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    flatten,
    inline_outer,
    lit,
    map_from_arrays,
    size,
    struct,
    when,
)

from hearthline.errors import QualityGateError, UnsupportedLayerError
from hearthline.functions import polygons
from hearthline.functions.coordinates import (
    CALIFORNIA,
    WGS84,
    WEB_MERCATOR,
    BoundingBox,
    project_point,
    usable_coordinates,
    to_web_mercator,
)
from hearthline.operators.shaping import (
    build_report,
    require_columns,
    filter_without_pushdown,
    filter_not_null,
)
from hearthline.operators.spatial import (
    MATCHES,
    NEARBY,
    Extent,
    with_enclosing_shapes,
    with_nearby_shapes,
)
from hearthline.scaling.checkpoints import checkpoint, checkpoint_with_metrics

logger = logging.getLogger(__name__)

UNIFIED = "Unified"
FEATURE_COLUMNS = ("district_type", "district_name", "geometry_json")
MAX_DISTANCE_DEGREES = 0.05
TIE_TOLERANCE_DEGREES = 1e-9

_LAYER_KEYS = ("file_name", "crs")


def parse_district_shapes(features: DataFrame) -> DataFrame:
    """Parse geometries into source ``listed_rings`` and repaired ``rings``, dropping unparseable features."""
    id_col = "feature_no" if "feature_no" in features.columns else "feature_id"
    require_columns(features, [id_col, *FEATURE_COLUMNS], "The district layer")
    parsed_df = features.withColumn(
        "polygons", polygons.parse_polygons("geometry_json")
    )
    valid_df = filter_not_null(parsed_df, ["polygons"]).withColumn(
        "listed_rings", polygons.listed_rings("polygons")
    )
    repaired_df = valid_df.withColumns(
        {"shape": col(id_col), "rings": polygons.repair_rings("listed_rings")}
    )
    return repaired_df.drop("polygons")


def select_named_districts(
    features: DataFrame, district_type: str = UNIFIED
) -> DataFrame:
    """Apply :func:`parse_district_shapes` to features with a non-null name and exactly this ``district_type``."""
    require_columns(features, FEATURE_COLUMNS, "The district layer")
    return parse_district_shapes(
        features.filter(col("district_type") == district_type).dropna(
            subset="district_name"
        )
    )


def describe_geometries(features: DataFrame) -> DataFrame:
    """Add each feature's geometry type, pre-repair counts and bounding box, all null if it cannot be parsed."""
    geometry = col("polygons")
    vertices = col("vertices")
    parsed_df = features.withColumn(
        "polygons", polygons.parse_polygons("geometry_json")
    ).withColumn("vertices", flatten(polygons.listed_rings(geometry)))
    geometry_stats = {
        "geometry_type": when(
            geometry.isNotNull(), polygons.geometry_type("geometry_json")
        ),
        "polygon_count": array_size(geometry).cast("long"),
        "ring_count": array_size(flatten(geometry)).cast("long"),
        "vertex_count": array_size(vertices).cast("long"),
        "min_x": array_min(vertices["x"]),
        "min_y": array_min(vertices["y"]),
        "max_x": array_max(vertices["x"]),
        "max_y": array_max(vertices["y"]),
    }
    return parsed_df.withColumns(geometry_stats).drop("polygons", "vertices")


def describe_repairs(shapes: DataFrame) -> DataFrame:
    """Add ring repair counts and the repaired edge count and perimeter to :func:`parse_district_shapes` output."""
    ring_count = size("rings").cast("long")
    open_rings = F.filter(polygons.proper_rings("listed_rings"), polygons.is_open)
    repair_stats = {
        "kept_rings": ring_count,
        "dropped_rings": size("listed_rings") - ring_count,
        "closed_rings": size(open_rings).cast("long"),
        "edge_count": size("lengths").cast("long"),
        "perimeter": aggregate(
            "lengths", lit(0.0), lambda total, length: total + length
        ),
    }
    return (
        shapes.withColumn("lengths", polygons.edge_lengths("rings"))
        .withColumns(repair_stats)
        .drop("lengths")
    )


def project_points(homes: DataFrame, region: BoundingBox = CALIFORNIA) -> DataFrame:
    """Filter to homes with usable coordinates and add their Web Mercator projection as ``x_m`` and ``y_m``."""
    x, y = to_web_mercator(col("longitude"), col("latitude"))
    return filter_without_pushdown(homes, usable_coordinates(region)).withColumns(
        {"x_m": x, "y_m": y}
    )


def with_district(
    homes: DataFrame,
    districts: DataFrame,
    region: BoundingBox = CALIFORNIA,
    per_layer: bool = False,
) -> DataFrame:
    """Add each home's ``district_name`` from :func:`select_named_districts` output, keeping one row per home.

    ``name_count`` is the number of distinct matching names. If several match, the lexicographically first is used.
    ``homes`` may be a streaming DataFrame. With ``per_layer``, ``file_name`` and ``crs`` are additional join keys.
    """
    joined_df = _with_matching_labels(
        homes, districts, col("district_name"), region, per_layer
    )
    district_cols = {
        "district_name": array_min(MATCHES),
        "name_count": size(array_distinct(MATCHES)).cast("long"),
    }
    return joined_df.withColumns(district_cols).drop(MATCHES)


def with_district_per_layer(homes: DataFrame, features: DataFrame) -> DataFrame:
    """Apply :func:`with_district` for every layer (``file_name``) of ``features``, in one pass over ``homes``.

    Layers with an unsupported CRS are logged and skipped.
    """
    selected_df = features.select(*_LAYER_KEYS, "feature_no", *FEATURE_COLUMNS)
    features, metrics = checkpoint_with_metrics(
        selected_df, layers=collect_set(struct(*_LAYER_KEYS))
    )
    crs_by_layer = {}
    for file_name, crs in sorted(metrics["layers"]):
        if crs is None:
            logger.warning(
                "Skipping district layer %s: it is neither in degrees nor in Web Mercator",
                file_name,
            )
        else:
            crs_by_layer[file_name] = crs
    layers = map_from_arrays(
        lit(list(crs_by_layer)), lit(list(crs_by_layer.values()))
    ).cast("map<string, string>")
    exploded_homes = homes.select("*", explode(layers).alias(*_LAYER_KEYS))
    return with_district(
        exploded_homes, select_named_districts(features), per_layer=True
    ).drop("crs")


def count_district_changes(
    homes: DataFrame, current_districts: DataFrame, earlier_features: DataFrame
) -> DataFrame:
    """Count homes whose district changed, grouped by earlier layer, ``earlier_district`` and ``current_district``."""
    current_df = with_district(homes, current_districts).withColumnRenamed(
        "district_name", "current_district"
    )
    comparison_df = with_district_per_layer(
        current_df, earlier_features
    ).withColumnRenamed("district_name", "earlier_district")
    changed_df = filter_without_pushdown(
        comparison_df, ~col("earlier_district").eqNullSafe(col("current_district"))
    )
    return changed_df.groupBy("file_name", "earlier_district", "current_district").agg(
        F.count("*").alias("sold_records")
    )


def find_containing_features(homes: DataFrame, features: DataFrame) -> DataFrame:
    """Left join homes with usable coordinates to the features that contain them, one row per match."""
    label = struct("feature_id", "district_type", "district_name")
    joined_df = _with_matching_labels(
        filter_without_pushdown(homes, usable_coordinates()),
        parse_district_shapes(features),
        label,
    )
    return joined_df.select(*homes.columns, inline_outer(MATCHES))


def find_ambiguous_matches(homes: DataFrame, features: DataFrame) -> DataFrame:
    """Return one row per home and district type that matches more than one distinct district name."""
    shapes = parse_district_shapes(
        features.dropna(subset=["district_type", "district_name"])
    )
    matches = col(MATCHES)
    exploded_df = _with_matching_labels(
        homes, shapes, struct("district_type", "district_name")
    ).withColumn(
        "district_type", explode_outer(array_distinct(matches["district_type"]))
    )
    same_type_matches = F.filter(
        matches, lambda match: match["district_type"] == col("district_type")
    )
    names_df = exploded_df.withColumn(
        "names", array_distinct(same_type_matches["district_name"])
    )
    return names_df.filter(size("names") > 1).select(
        *homes.columns,
        "district_type",
        size("names").cast("long").alias("name_count"),
        array_min("names").alias("first_name"),
        array_max("names").alias("last_name"),
    )


def require_unambiguous(
    homes: DataFrame, features: DataFrame, district_type: str = UNIFIED
) -> None:
    """Raise :class:`QualityGateError` if :func:`find_ambiguous_matches` returns any rows for ``district_type``."""
    ambiguous_df = find_ambiguous_matches(
        homes, features.filter(col("district_type") == district_type)
    )
    require_no_ambiguous_homes(ambiguous_df.count(), district_type)


def require_no_ambiguous_homes(
    ambiguous_count: int, district_type: str = UNIFIED
) -> None:
    """Raise :class:`QualityGateError` if any homes have an ambiguous district match."""
    if ambiguous_count:
        raise QualityGateError(
            f"{ambiguous_count:,} homes lie in differently named {district_type} districts"
        )


def require_same_row_count(rows_before: int, rows_after: int) -> None:
    """Raise :class:`QualityGateError` if district assignment changed the row count."""
    if rows_before != rows_after:
        raise QualityGateError(
            f"District assignment turned {rows_before:,} rows into {rows_after:,}"
        )


def find_nearest_districts(
    homes: DataFrame, districts: DataFrame, max_distance: float = MAX_DISTANCE_DEGREES
) -> DataFrame:
    """Return unmatched homes that have usable coordinates, with the nearest district within ``max_distance`` degrees."""
    if _get_crs(districts) != WGS84:
        raise UnsupportedLayerError(
            "Distances to districts can be measured only in a layer that is in degrees"
        )
    districts = checkpoint(districts.select("shape", "district_name", "rings"))
    district_name = col("district_name")
    joined_df = _with_matching_labels(
        filter_without_pushdown(homes, usable_coordinates()), districts, district_name
    )
    unmatched_df = joined_df.filter(size(MATCHES) == 0)
    distances_df = with_nearby_shapes(
        unmatched_df,
        col("longitude"),
        col("latitude"),
        districts,
        district_name,
        Extent(*CALIFORNIA),
        max_distance,
    ).withColumn("distance_degrees", array_min(col(NEARBY)["distance"]))
    nearest_shapes = F.filter(
        NEARBY,
        lambda shape: shape["distance"]
        <= col("distance_degrees") + TIE_TOLERANCE_DEGREES,
    )
    return distances_df.select(
        *homes.columns,
        array_min(nearest_shapes["label"]).alias("nearest_district"),
        "distance_degrees",
    )


def mapping_summary(assigned_homes: DataFrame, districts: DataFrame) -> DataFrame:
    """Return seven counts that reconcile :func:`with_district` output with its input homes and districts."""
    total_count = F.count("*")
    usable_count = count_if(usable_coordinates())
    matched_count = F.count("district_name")
    # Downstream consumers of the report depend on these labels.
    home_counts = {
        "Total property rows": total_count,
        "Rows with usable California coordinates": usable_count,
        "Rows excluded for unusable coordinates": total_count - usable_count,
        "Rows matched to a Unified district": matched_count,
        "Usable-coordinate rows without a district match": usable_count - matched_count,
    }
    district_counts = {
        "Unified polygon records in source": total_count,
        "Unique Unified district names in source": count_distinct("district_name"),
    }

    def build_count_report(df: DataFrame, counts: dict[str, Column]) -> DataFrame:
        return build_report(
            df,
            [
                {"check_name": label, "row_count": count}
                for label, count in counts.items()
            ],
        )

    return build_count_report(assigned_homes, home_counts).unionByName(
        build_count_report(districts, district_counts)
    )


def _with_matching_labels(
    homes: DataFrame,
    shapes: DataFrame,
    label: Column,
    region: BoundingBox = CALIFORNIA,
    per_layer: bool = False,
) -> DataFrame:
    """Project each home into the shapes' CRS and add the ``label`` of every shape that contains it."""
    x = when(usable_coordinates(region), col("longitude"))
    y = col("latitude")
    extent = Extent(*region)
    if per_layer or _get_crs(shapes) == WEB_MERCATOR:
        crs = col("crs") if per_layer else lit(WEB_MERCATOR)
        west, south, east, north = map(lit, region)
        x, y = project_point(x, y, crs)
        extent = Extent(
            *project_point(west, south, crs), *project_point(east, north, crs)
        )
    return with_enclosing_shapes(
        homes, x, y, shapes, label, extent, _LAYER_KEYS if per_layer else ()
    )


def _get_crs(shapes: DataFrame) -> str:
    if "crs" not in shapes.columns:
        return WGS84
    layers = (
        shapes.select(*[name for name in _LAYER_KEYS if name in shapes.columns])
        .distinct()
        .take(2)
    )
    if len(layers) > 1 or any(
        layer.crs not in (WGS84, WEB_MERCATOR) for layer in layers
    ):
        raise UnsupportedLayerError(
            f"Expected one layer, in degrees or Web Mercator, but found {layers}"
        )
    return layers[0].crs if layers else WGS84
