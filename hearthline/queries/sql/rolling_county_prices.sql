SELECT
    span.county_or_parish,
    span.yr_mo,
    count(*) FILTER (sale.yr_mo = span.yr_mo) AS month_records,
    count(*) AS span_records,
    median(close_price) AS rolling_median_close_price,
    median(price_per_sq_ft) AS rolling_median_price_per_sq_ft
FROM (SELECT DISTINCT county_or_parish, yr_mo, date_trunc('month', close_date) AS last_month FROM analysis_set) AS span
JOIN analysis_set AS sale
    ON sale.county_or_parish IS NOT DISTINCT FROM span.county_or_parish
    AND date_diff('month', date_trunc('month', sale.close_date), span.last_month) BETWEEN 0 AND 2
GROUP BY ALL
