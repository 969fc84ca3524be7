-- The edges of the kept rings, the closing one included, without those of no length.
SELECT file_name, feature_id, district_type, district_name, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
FROM (
    SELECT * EXCLUDE (ring), unnest(ring) AS a, unnest(list_append(ring[2:], ring[1])) AS b
    FROM layer_rings
    WHERE kept
)
WHERE a[:2] <> b[:2]
