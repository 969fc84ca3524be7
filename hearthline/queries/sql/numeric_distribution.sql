SELECT
    field_name,
    IF(count(money) > 0, 'OK', 'NO NUMERIC VALUES') AS status,
    count(money) AS value_count,
    count(row_id) - count(money) AS missing_count,
    round_even(min(money) * 1e2, 0) / 1e2 AS min_value,
    round_even(quantile_cont(money, 0.01) * 1e2, 0) / 1e2 AS p01,
    round_even(quantile_cont(money, 0.05) * 1e2, 0) / 1e2 AS p05,
    round_even(quantile_cont(money, 0.1) * 1e2, 0) / 1e2 AS p10,
    round_even(quantile_cont(money, 0.25) * 1e2, 0) / 1e2 AS p25,
    round_even(quantile_cont(money, 0.5) * 1e2, 0) / 1e2 AS median_p50,
    round_even(avg(money) * 1e2, 0) / 1e2 AS mean_value,
    round_even(quantile_cont(money, 0.75) * 1e2, 0) / 1e2 AS p75,
    round_even(quantile_cont(money, 0.9) * 1e2, 0) / 1e2 AS p90,
    round_even(quantile_cont(money, 0.95) * 1e2, 0) / 1e2 AS p95,
    round_even(quantile_cont(money, 0.99) * 1e2, 0) / 1e2 AS p99,
    round_even(max(money) * 1e2, 0) / 1e2 AS max_value
FROM unnest(['close_price', 'living_area', 'days_on_market', 'fireplaces_total']) AS asked(field_name)
LEFT JOIN (SELECT * FROM read_cells SEMI JOIN lenient_residential USING (row_id)) ON column_name = field_name
GROUP BY field_name
UNION ALL BY NAME
SELECT 'association_fee' AS field_name, 'COLUMN NOT FOUND' AS status
