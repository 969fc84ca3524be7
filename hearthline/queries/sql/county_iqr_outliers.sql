SELECT
    row_id,
    county_or_parish,
    COLUMNS('_outlier_flag$'),
    price_fences[1] AS price_lower_bound,
    price_fences[2] AS price_upper_bound
FROM county_flagged_sales
