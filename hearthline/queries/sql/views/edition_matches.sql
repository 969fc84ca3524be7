WITH points AS (SELECT * FROM edition_points)
{{features_around_points}}
