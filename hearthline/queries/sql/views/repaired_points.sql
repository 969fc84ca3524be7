-- The cleaned sales whose unusable position is usable under another reading.
SELECT '' AS file_name, * FROM (
    SELECT
        row_id,
        listing_key,
        unnest(['longitude sign', 'latitude sign', 'swapped', 'swapped and longitude sign']) AS slip,
        unnest([latitude, -latitude, longitude, longitude]) AS y,
        unnest([-longitude, longitude, latitude, -latitude]) AS x
    FROM cleaned_sales
    WHERE NOT usable
)
WHERE y BETWEEN 32.0 AND 42.1 AND x BETWEEN -124.5 AND -114.0
