SELECT
    field_name,
    quantile_cont(field_value, 0.25) AS q1,
    quantile_cont(field_value, 0.75) AS q3,
    q3 - q1 AS iqr,
    q1 - 1.5 * iqr AS lower_bound,
    q3 + 1.5 * iqr AS upper_bound
FROM fenced_values
GROUP BY field_name
