SELECT
    row_id,
    district_type,
    count(DISTINCT district_name) AS name_count,
    min(district_name) AS first_name,
    max(district_name) AS last_name
FROM sale_matches
WHERE district_type IS NOT NULL
GROUP BY ALL
HAVING name_count > 1
