SELECT
    *,
    null_count / nullif(record_count, 0) * 100 AS null_percent,
    sum(null_count) OVER months / nullif(sum(record_count) OVER months, 0) * 100 AS overall_null_percent
FROM (
    SELECT
        extract_month,
        column_name,
        list_contains(kept_columns, column_name) AS in_header,
        count(line_id) AS record_count,
        count(line_id) - count(record[column_name]) AS null_count
    FROM (
        SELECT *, unnest(list_distinct(flatten(list(kept_columns) OVER ()))) AS column_name
        FROM chosen_files
        WHERE dataset = 'sold'
    )
    LEFT JOIN named_records USING (file_id)
    GROUP BY ALL
)
WINDOW months AS (PARTITION BY column_name)
