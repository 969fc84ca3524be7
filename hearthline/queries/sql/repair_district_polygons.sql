SELECT
    feature_id,
    district_name,
    count(*) FILTER (kept) AS kept_rings,
    count(*) FILTER (NOT kept) AS dropped_rings,
    count(*) FILTER (kept AND is_open) AS closed_rings,
    coalesce(edges, 0) AS edge_count,
    coalesce(length, 0) AS perimeter
FROM unified_districts
LEFT JOIN (SELECT file_name, feature_id, kept, ring[1] <> ring[-1] AS is_open FROM layer_rings)
    USING (file_name, feature_id)
LEFT JOIN (
    SELECT file_name, feature_id, count(*) AS edges, sum(sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2)) AS length
    FROM layer_edges
    GROUP BY ALL
) USING (file_name, feature_id)
GROUP BY ALL
