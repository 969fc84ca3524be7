"""Queries on school district layers and their spatial joins with sales and listings."""

from pyspark.sql import DataFrame, SparkSession

from hearthline.functions.arithmetic import round_half_even
from hearthline.operators import districts
from hearthline.operators.shaping import cast_columns
from hearthline.queries.inputs import load_districts, load_sales
from hearthline.sources.geojson import layer_features
from hearthline.sources.tables import read_table

_POINT_COLUMNS = ["row_id", "longitude", "latitude"]


def repair_district_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the geometry repairs each Unified district needs before point-in-polygon matching."""
    return districts.describe_repairs(load_districts(spark, data_dir)).select(
        "feature_id",
        "district_name",
        "kept_rings",
        "dropped_rings",
        "closed_rings",
        "edge_count",
        "perimeter",
    )


def project_sale_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the cleaned sales with valid coordinates to Web Mercator points, in metres."""
    return districts.project_points(_load_sale_points(spark, data_dir))


def points_in_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each listing record with valid coordinates to all district features, of any type, that contain it."""
    listings_df = cast_columns(
        read_table(spark, data_dir, "listing_records").select(*_POINT_COLUMNS)
    )
    matches_df = districts.find_containing_features(
        listings_df, read_table(spark, data_dir, "district_features")
    )
    return matches_df.drop("longitude", "latitude")


def assign_districts_by_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned sale's Unified district in every previous version of the layer."""
    features_df = layer_features(read_table(spark, data_dir, "district_files"))
    assigned_df = districts.with_district_per_layer(
        _load_sale_points(spark, data_dir), features_df
    )
    return assigned_df.select("file_name", "row_id", "district_name", "name_count")


def district_border_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned sales that changed district since each previous layer version, by old and new district."""
    previous_df = layer_features(read_table(spark, data_dir, "district_files"))
    return districts.count_district_changes(
        _load_sale_points(spark, data_dir), load_districts(spark, data_dir), previous_df
    )


def ambiguous_district_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sales that match multiple districts of the same type with different names."""
    features_df = read_table(spark, data_dir, "district_features")
    return districts.find_ambiguous_matches(
        _load_sale_points(spark, data_dir), features_df
    ).drop("longitude", "latitude")


def district_mapping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned sales with valid coordinates, the sales matched to a district, and the districts."""
    unified_df = load_districts(spark, data_dir)
    return districts.mapping_summary(
        districts.with_district(_load_sale_points(spark, data_dir), unified_df),
        unified_df,
    )


def nearest_district_for_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest Unified district in range for each cleaned sale on a boundary or outside all of them."""
    nearest_df = districts.find_nearest_districts(
        _load_sale_points(spark, data_dir), load_districts(spark, data_dir)
    )
    distance = round_half_even("distance_degrees", 7).alias("distance_degrees")
    return nearest_df.select("row_id", "nearest_district", distance)


def _load_sale_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_sales(spark, data_dir).select(*_POINT_COLUMNS)
