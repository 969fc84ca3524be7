SELECT
    county_or_parish,
    strftime(month_start, '%Y-%m') AS year_month,
    count(*) FILTER (listed = month_start) AS new_listings,
    count(*) FILTER (closed = month_start) AS closed_sales,
    count(*) FILTER (listed <= month_start AND (is_open OR changed > month_start)) AS open_listings,
    open_listings / nullif(closed_sales, 0) AS months_of_supply
FROM (
    SELECT *, unnest((SELECT list(month_start) FROM feed_months)) AS month_start
    FROM (
        SELECT
            county_or_parish,
            date_trunc('month', listing_contract_date) AS listed,
            date_trunc('month', contract_status_change_date) AS changed,
            standard_status IN ('Active', 'Pending') AS is_open
        FROM current_listings
        UNION ALL BY NAME
        SELECT county_or_parish, date_trunc('month', close_date) AS closed
        FROM cleaned_sales
        WHERE close_date IS NOT NULL
    )
)
GROUP BY county_or_parish, month_start
