WITH months AS (
    SELECT
        yr_mo,
        date_trunc('month', close_date) AS month_start,
        count(*) AS sold_records,
        sum(close_price) AS dollar_volume,
        median(close_price) AS median_close_price,
        median(price_per_sq_ft) AS median_price_per_sq_ft,
        median(price_ratio) AS median_price_ratio,
        median(days_on_market) AS median_days_on_market
    FROM analysis_set
    WHERE close_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    months.* EXCLUDE (month_start),
    rate_30yr_fixed,
    months.median_close_price / month_before.median_close_price AS price_vs_prior_month,
    months.median_close_price / year_before.median_close_price AS price_vs_prior_year
FROM months
LEFT JOIN monthly_rates ON year_month = months.yr_mo
LEFT JOIN months AS month_before ON month_before.month_start = months.month_start - INTERVAL 1 MONTH
LEFT JOIN months AS year_before ON year_before.month_start = months.month_start - INTERVAL 1 YEAR
