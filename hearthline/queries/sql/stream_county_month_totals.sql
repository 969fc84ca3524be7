SELECT
    county_or_parish,
    yr_mo,
    count(*) AS sold_records,
    sum(close_price) AS dollar_volume,
    max(close_price) AS max_close_price,
    avg(days_on_market) AS mean_days_on_market
FROM cleaned_sales
WHERE close_date IS NOT NULL
GROUP BY ALL
