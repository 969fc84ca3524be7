SELECT
    row_id, listing_key, county_or_parish, close_date, close_price, original_list_price, living_area,
    days_on_market, purchase_contract_date, listing_contract_date, latitude, longitude,
    price_ratio, close_to_original_list_ratio, price_per_sq_ft, close_year, close_month, yr_mo,
    listing_to_contract_days, contract_to_close_days, district_name
FROM enriched_sales
WHERE COLUMNS('^price_|_to_|^close_(year|month)|yr_mo|district_name') IS NOT NULL
ORDER BY row_id
LIMIT 25
