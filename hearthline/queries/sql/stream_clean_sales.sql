SELECT
    row_id,
    CASE WHEN invalid THEN 'invalid' WHEN rate_30yr_fixed IS NULL THEN 'no_rate' ELSE 'clean' END AS outcome,
    close_date, close_price, rate_30yr_fixed, price_per_sq_ft, negative_timeline_flag, invalid_coordinates_flag
FROM measured_sales LEFT JOIN monthly_rates ON year_month = yr_mo
WHERE property_type = 'Residential'
