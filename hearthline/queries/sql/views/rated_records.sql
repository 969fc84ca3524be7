SELECT dataset, row_id, listing_key, rate_date, strftime(rate_date, '%Y-%m') AS year_month, rate_30yr_fixed
FROM (
    SELECT 'sold' AS dataset, row_id, listing_key, property_type, close_date AS rate_date FROM typed_sales
    UNION ALL
    SELECT 'listing', row_id, listing_key, property_type, listing_contract_date FROM typed_listings
)
LEFT JOIN monthly_rates ON monthly_rates.year_month = strftime(rate_date, '%Y-%m')
WHERE property_type = 'Residential'
