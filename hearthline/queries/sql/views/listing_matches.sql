WITH points AS (
    SELECT '' AS file_name, row_id, longitude AS x, latitude AS y FROM located_listings WHERE usable
)
{{features_around_points}}
