SELECT row_id, listing_key, slip, y AS latitude, x AS longitude, min(district_name) AS district_name
FROM repaired_points LEFT JOIN (SELECT * FROM repaired_matches WHERE district_type = 'Unified') USING (row_id)
GROUP BY ALL
