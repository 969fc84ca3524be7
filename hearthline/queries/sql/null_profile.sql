SELECT
    column_name,
    dtype,
    count(row_id) - count(text) AS null_count,
    count(text) AS non_null_count,
    round_even(null_count / nullif(count(row_id), 0) * 100 * 1e2, 0) / 1e2 AS null_percent,
    coalesce(null_percent > 90, false) AS over_90_percent,
    row_number() OVER (ORDER BY null_count DESC, column_name) AS null_rank
FROM column_types
LEFT JOIN (SELECT * FROM sold_cells SEMI JOIN lenient_residential USING (row_id)) USING (column_name)
GROUP BY column_name, dtype
