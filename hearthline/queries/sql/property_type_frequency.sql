SELECT
    label AS property_type,
    count(*) AS row_count,
    round_even(row_count / sum(row_count) OVER () * 100 * 1e2, 0) / 1e2 AS row_percent,
    row_number() OVER (ORDER BY row_count DESC, label) AS frequency_rank
FROM (
    SELECT
        regexp_replace(property_type, {{padding_pattern}}, '', 'g') AS trimmed,
        CASE WHEN trimmed IS NULL THEN '(missing)' WHEN trimmed = '' THEN '(blank)' ELSE trimmed END AS label
    FROM sold_records
)
GROUP BY label
