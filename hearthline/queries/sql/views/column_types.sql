SELECT
    column_name,
    CASE
        WHEN count(text) = 0 THEN 'double'
        WHEN count(text) = count(try_cast(regexp_extract(trimmed, '^[+-]?\d+$') AS BIGINT)) THEN 'bigint'
        WHEN count(text) = count(number) THEN 'double'
        WHEN bool_and(lower(trimmed) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS dtype
FROM (SELECT column_name FROM (DESCRIBE sold_records) WHERE column_name NOT IN ('row_id', 'extract_month'))
LEFT JOIN read_cells USING (column_name)
GROUP BY column_name
