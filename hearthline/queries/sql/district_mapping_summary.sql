SELECT check_name, row_count
FROM (
    SELECT
        count(*) AS "Total property rows",
        count(*) FILTER (usable) AS "Rows with usable California coordinates",
        count(*) FILTER (NOT usable) AS "Rows excluded for unusable coordinates",
        count(district_name) AS "Rows matched to a Unified district",
        count(*) FILTER (usable AND district_name IS NULL) AS "Usable-coordinate rows without a district match",
        (SELECT count(*) FROM unified_districts) AS "Unified polygon records in source",
        (SELECT count(DISTINCT district_name) FROM unified_districts) AS "Unique Unified district names in source"
    FROM enriched_sales
)
UNPIVOT (row_count FOR check_name IN (COLUMNS(*)))
