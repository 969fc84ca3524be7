WITH points AS (SELECT * FROM repaired_points)
{{features_around_points}}
