SELECT *, len(list_distinct(ring)) >= 3 AS kept
FROM (SELECT * EXCLUDE (polygons), unnest(flatten(polygons)) AS ring FROM layer_features)
