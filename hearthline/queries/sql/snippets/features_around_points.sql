-- Each of `points` with each feature of its layer around it, by casting a ray across all edges at its height.
SELECT file_name, row_id, feature_id, district_type, district_name
FROM (
    SELECT edge.*, row_id, x, y, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
    FROM points AS point
    JOIN layer_edges AS edge ON y >= least(y1, y2) AND y <= greatest(y1, y2)
    -- Not written as an equality, which would replace the range join with a join on the few layers.
    WHERE contains([edge.file_name], point.file_name)
)
GROUP BY ALL
HAVING count(*) FILTER ((y1 > y) <> (y2 > y) AND (side > 0) = (y2 > y1)) % 2 = 1
    AND NOT bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
