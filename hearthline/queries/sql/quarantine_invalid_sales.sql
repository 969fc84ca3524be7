SELECT
    row_id,
    extract_month,
    listing_key,
    concat_ws(
        ',',
        CASE WHEN close_price <= 0 THEN 'close_price' END,
        CASE WHEN living_area <= 0 THEN 'living_area' END,
        CASE WHEN days_on_market < 0 THEN 'days_on_market' END,
        CASE WHEN bedrooms_total < 0 THEN 'bedrooms_total' END,
        CASE WHEN bathrooms_total_integer < 0 THEN 'bathrooms_total_integer' END
    ) AS broken_rules,
    len(string_split(broken_rules, ',')) AS rule_count
FROM measured_sales
WHERE property_type = 'Residential' AND invalid
