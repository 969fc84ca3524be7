SELECT
    district_name,
    count(*) AS sold_records,
    count(DISTINCT county_or_parish) AS counties,
    median(close_price) AS median_close_price,
    median(price_per_sq_ft) AS median_price_per_sq_ft,
    median(price_ratio) AS median_price_ratio,
    median(days_on_market) AS median_days_on_market,
    median(premium) FILTER (county_or_parish IS NOT NULL) AS median_county_premium
FROM (
    SELECT *, price_per_sq_ft / median(price_per_sq_ft) OVER (PARTITION BY county_or_parish) AS premium
    FROM analysis_set
)
LEFT JOIN sale_districts USING (row_id)
GROUP BY district_name
