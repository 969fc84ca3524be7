SELECT
    row_id,
    longitude,
    latitude,
    6378137 * radians(longitude) AS x_m,
    6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) AS y_m
FROM cleaned_sales
WHERE usable
