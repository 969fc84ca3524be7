SELECT
    IF(regexp_matches(check_name, 'close|timeline'), 'date_consistency', 'geographic_quality') AS report,
    check_name,
    flagged_rows,
    round_even(flagged_rows / nullif(total_rows, 0) * 100 * 1e3, 0) / 1e3 AS flagged_percent,
    total_rows
FROM (
    SELECT count(*) AS total_rows, count(nullif(COLUMNS('.*_flag'), false)) AS '\0'
    FROM measured_sales
    WHERE property_type = 'Residential'
)
UNPIVOT (flagged_rows FOR check_name IN (COLUMNS('_flag$')))
