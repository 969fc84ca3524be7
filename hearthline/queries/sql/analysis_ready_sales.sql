SELECT
    row_id, listing_key, county_or_parish, close_price, living_area, days_on_market,
    yr_mo, price_ratio, price_per_sq_ft, rate_30yr_fixed, district_name
FROM analysis_set
LEFT JOIN sale_districts USING (row_id)
LEFT JOIN monthly_rates ON year_month = yr_mo
