SELECT
    row_id,
    field_name,
    listing_key,
    field_value,
    IF(field_value < lower_bound, 'low', 'high') AS side,
    IF(field_value < lower_bound, lower_bound, upper_bound) AS fence
FROM fenced_values
JOIN (
    SELECT
        field_name,
        quantile_cont(field_value, 0.25) AS q1,
        quantile_cont(field_value, 0.75) AS q3,
        q3 - q1 AS iqr,
        q1 - 1.5 * iqr AS lower_bound,
        q3 + 1.5 * iqr AS upper_bound
    FROM fenced_values
    WHERE extract_month < '202601'
    GROUP BY field_name
) USING (field_name)
WHERE extract_month >= '202601' AND field_value NOT BETWEEN lower_bound AND upper_bound
