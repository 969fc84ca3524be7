SELECT column_name, IF(suffix(column_name, '_date'), 'timestamp_ntz', 'double') AS dtype_after_cleaning, null_count
FROM (
    SELECT count(*) - count(COLUMNS('.+')) AS '\0'
    FROM (
        SELECT
            close_date, purchase_contract_date, listing_contract_date, contract_status_change_date,
            close_price, list_price, original_list_price, living_area, lot_size_acres, bedrooms_total,
            bathrooms_total_integer, days_on_market, year_built, latitude, longitude, rate_30yr_fixed
        FROM cleaned_sales LEFT JOIN monthly_rates ON year_month = yr_mo
    )
)
UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
