WITH RECURSIVE polish AS (
    SELECT 0 AS sweep, city, yr_mo, ln(price_per_sq_ft) AS value, 0::DOUBLE AS month_effect
    FROM cleaned_sales
    WHERE city IS NOT NULL AND yr_mo IS NOT NULL AND price_per_sq_ft IS NOT NULL
    UNION ALL
    SELECT sweep + 1, city, yr_mo, value, median(value - city_effect) OVER (PARTITION BY yr_mo)
    FROM (SELECT *, median(value - month_effect) OVER (PARTITION BY city) AS city_effect FROM polish WHERE sweep < 5)
)
SELECT
    yr_mo,
    count(*) AS sold_records,
    100 * exp(month_effect - first(month_effect) OVER (ORDER BY yr_mo)) AS price_index
FROM polish
WHERE sweep = 5
GROUP BY yr_mo, month_effect
