SELECT
    row_id,
    price_ratio, close_to_original_list_ratio, price_per_sq_ft, close_year, close_month, yr_mo,
    listing_to_contract_days, contract_to_close_days
FROM measured_sales
