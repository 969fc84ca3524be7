WITH unmatched AS (
    SELECT row_id, longitude AS x, latitude AS y FROM enriched_sales WHERE usable AND district_name IS NULL
),
near AS (
    SELECT
        row_id,
        district_name,
        ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / ((x2 - x1) ** 2 + (y2 - y1) ** 2) AS projected,
        least(greatest(projected, 0), 1) AS along,
        sqrt((x - x1 - along * (x2 - x1)) ** 2 + (y - y1 - along * (y2 - y1)) ** 2) AS distance
    FROM unmatched
    JOIN layer_edges ON y >= least(y1, y2) - 0.06 AND y <= greatest(y1, y2) + 0.06
    WHERE file_name = '' AND district_type = 'Unified' AND district_name IS NOT NULL AND distance <= 0.05
    QUALIFY distance <= min(distance) OVER (PARTITION BY row_id) + 1e-9
)
SELECT row_id, min(district_name) AS nearest_district, round_even(min(distance) * 1e7, 0) / 1e7 AS distance_degrees
FROM unmatched LEFT JOIN near USING (row_id)
GROUP BY row_id
