SELECT
    row_id, listing_key,
    close_date, purchase_contract_date, listing_contract_date, contract_status_change_date,
    close_price, list_price, original_list_price, living_area, lot_size_acres, bedrooms_total,
    bathrooms_total_integer, days_on_market, year_built, latitude, longitude,
    yr_mo AS year_month, rate_30yr_fixed,
    listing_after_close_flag, purchase_after_close_flag, negative_timeline_flag,
    missing_coordinates_flag, zero_coordinates_flag, positive_longitude_flag,
    implausible_coordinates_flag, invalid_coordinates_flag
FROM cleaned_sales LEFT JOIN monthly_rates ON monthly_rates.year_month = yr_mo
