SELECT file_name, row_id, min(district_name) AS district_name, count(DISTINCT district_name) AS name_count
FROM edition_points
LEFT JOIN (SELECT * FROM edition_matches WHERE district_type = 'Unified') USING (file_name, row_id)
GROUP BY ALL
