-- Each non-null value of the three outlier fields of the cleaned sales.
UNPIVOT (
    SELECT row_id, extract_month, listing_key, county_or_parish, close_price, living_area, days_on_market
    FROM cleaned_sales
) ON close_price, living_area, days_on_market INTO NAME field_name VALUE field_value
