SELECT
    row_id, listing_key, county_or_parish,
    price_ratio, close_to_original_list_ratio, price_per_sq_ft, close_year, close_month, yr_mo,
    listing_to_contract_days, contract_to_close_days, district_name
FROM enriched_sales
