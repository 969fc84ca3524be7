SELECT
    extract_month,
    column_name,
    count(*) - count(text) AS raw_nulls,
    count(text) FILTER (NOT is_lost) AS readable,
    count(text) FILTER (is_lost) AS lost,
    count(money) FILTER (is_lost AND NOT is_date) AS rescued_by_currency,
    first(text ORDER BY copies DESC, text) FILTER (is_lost AND text IS NOT NULL) AS top_lost_text
FROM (
    SELECT
        *,
        suffix(column_name, '_date') AS is_date,
        IF(is_date, NOT coalesce(year(moment) BETWEEN 1678 AND 2261, false), number IS NULL) AS is_lost,
        count(*) OVER (PARTITION BY extract_month, column_name, text) AS copies
    FROM read_cells
    WHERE is_date
        OR regexp_matches(column_name, '_price$|^(living|lot|bedrooms|bathrooms|days|year)_|itude$')
)
GROUP BY ALL
