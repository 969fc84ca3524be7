SELECT
    3 - bit_count(grouping(county_or_parish, property_sub_type, close_year))::BIGINT AS segment_depth,
    county_or_parish,
    property_sub_type,
    close_year,
    count(*) AS sold_records,
    median(close_price) AS median_close_price,
    median(price_per_sq_ft) AS median_price_per_sq_ft,
    median(days_on_market) AS median_days_on_market
FROM analysis_set
GROUP BY ROLLUP (county_or_parish, property_sub_type, close_year)
HAVING count(*) > 0
