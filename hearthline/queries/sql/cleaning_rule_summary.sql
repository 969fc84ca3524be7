SELECT
    check_name,
    flagged_rows,
    round_even(flagged_rows / nullif(rows_before, 0) * 100 * 1e3, 0) / 1e3 AS flagged_percent,
    rows_before,
    rows_after,
    34::BIGINT AS columns_before,
    40::BIGINT AS columns_after
FROM (
    SELECT
        count(*) AS rows_before,
        count(*) FILTER (NOT invalid) AS rows_after,
        count(*) FILTER (close_price <= 0) AS "ClosePrice <= 0",
        count(*) FILTER (living_area <= 0) AS "LivingArea <= 0",
        count(*) FILTER (days_on_market < 0) AS "DaysOnMarket < 0",
        count(*) FILTER (bedrooms_total < 0) AS "BedroomsTotal < 0",
        count(*) FILTER (bathrooms_total_integer < 0) AS "BathroomsTotalInteger < 0",
        count(*) FILTER (invalid) AS "Any invalid numeric rule (rows removed)"
    FROM measured_sales
    WHERE property_type = 'Residential'
)
UNPIVOT (flagged_rows FOR check_name IN (COLUMNS(* EXCLUDE (rows_before, rows_after))))
