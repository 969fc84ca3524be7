SELECT
    county_or_parish,
    count(*) AS month_count,
    CASE WHEN month_count >= 3 AND count(DISTINCT sales) > 1 AND count(DISTINCT rate) > 1 THEN
        round_even(corr(sales, rate) * 1e6, 0) / 1e6
    END AS sales_rate_correlation,
    CASE WHEN month_count >= 3 AND count(DISTINCT price) > 1 AND count(DISTINCT rate) > 1 THEN
        round_even(corr(price, rate) * 1e6, 0) / 1e6
    END AS price_rate_correlation
FROM (
    SELECT county_or_parish, yr_mo, rate_30yr_fixed AS rate, count(*) AS sales, median(price_per_sq_ft) AS price
    FROM analysis_set JOIN monthly_rates ON year_month = yr_mo
    GROUP BY ALL
)
WHERE price IS NOT NULL
GROUP BY county_or_parish
