SELECT file_name, earlier_district, district_name AS current_district, count(*) AS sold_records
FROM (
    SELECT file_name, row_id, min(district_name) AS earlier_district
    FROM edition_points
    LEFT JOIN (SELECT * FROM edition_matches WHERE district_type = 'Unified') USING (file_name, row_id)
    GROUP BY ALL
)
LEFT JOIN sale_districts USING (row_id)
WHERE earlier_district IS DISTINCT FROM district_name
GROUP BY ALL
