SELECT listing_key, property_type, county_or_parish, close_date, close_price
FROM (SELECT DISTINCT * EXCLUDE (row_id, extract_month) FROM sold_records)
