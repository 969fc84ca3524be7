SELECT row_id, min(district_name) AS district_name FROM sale_matches WHERE district_type = 'Unified' GROUP BY ALL
