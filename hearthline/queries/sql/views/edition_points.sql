-- Each cleaned sale in the plane of each usable earlier layer.
SELECT
    layer.file_name,
    row_id,
    IF(layer.crs = 'EPSG:3857', 6378137 * radians(longitude), longitude) AS x,
    CASE WHEN usable THEN
        IF(layer.crs = 'EPSG:3857', 6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)), latitude)
    END AS y
FROM (
    SELECT row_id, longitude, latitude, usable, unnest((
        SELECT list(DISTINCT {file_name: file_name, crs: crs})
        FROM layer_features
        WHERE file_name <> '' AND crs IS NOT NULL
    )) AS layer
    FROM cleaned_sales
)
