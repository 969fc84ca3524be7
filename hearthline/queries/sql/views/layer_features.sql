-- The features of all layers. The current layer has the empty file name.
SELECT
    * EXCLUDE (geometry),
    CASE geometry ->> 'type'
        WHEN 'Polygon' THEN nullif([try_cast(geometry -> 'coordinates' AS DOUBLE[][][])], [NULL])
        WHEN 'MultiPolygon' THEN try_cast(geometry -> 'coordinates' AS DOUBLE[][][][])
    END AS polygons,
    CASE WHEN polygons IS NOT NULL THEN geometry ->> 'type' END AS geometry_type
FROM (
    SELECT
        '' AS file_name, feature_id, district_type, district_name,
        'EPSG:4326' AS crs, try_cast(geometry_json AS JSON) AS geometry
    FROM district_features
    UNION ALL
    SELECT
        file_name,
        feature_no,
        feature ->> '$.properties.DistrictType',
        feature ->> '$.properties.DistrictName',
        CASE
            WHEN crs_name IS NULL OR regexp_matches(crs_name, '(CRS84|4326)$') THEN 'EPSG:4326'
            WHEN crs_name LIKE '%3857' THEN 'EPSG:3857'
        END,
        feature -> 'geometry'
    FROM (
        SELECT file_name, crs_name, unnest(features) AS feature, generate_subscripts(features, 1) AS feature_no
        FROM (
            SELECT
                file_name,
                try_cast(geojson_text AS JSON) ->> '$.crs.properties.name' AS crs_name,
                try_cast(geojson_text AS JSON) -> '$.features[*]' AS features
            FROM district_files
        )
    )
)
