SELECT
    yr_mo,
    lag_months,
    count(*) AS sale_count,
    sum(sale_count) OVER (PARTITION BY yr_mo ORDER BY lag_months) / sum(sale_count) OVER (PARTITION BY yr_mo) * 100
        AS cumulative_percent
FROM (
    SELECT
        yr_mo,
        (try_cast(extract_month[:4] AS BIGINT) - close_year) * 12
            + try_cast(extract_month[5:] AS BIGINT) - close_month AS lag_months
    FROM measured_sales
    WHERE property_type = 'Residential'
        AND close_date IS NOT NULL
        AND regexp_full_match(extract_month, '\d{4}(0[1-9]|1[0-2])')
    QUALIFY listing_key IS NULL OR row_id = min(row_id) OVER (PARTITION BY listing_key)
)
GROUP BY yr_mo, lag_months
