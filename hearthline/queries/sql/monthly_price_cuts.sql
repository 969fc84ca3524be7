SELECT
    extract_month,
    count(*) FILTER (list_price < earlier_price) AS price_cuts,
    count(*) FILTER (list_price > earlier_price) AS price_raises,
    median(earlier_price - list_price) FILTER (list_price < earlier_price) AS median_cut_dollars,
    median((1 - list_price / earlier_price) * 100) FILTER (list_price < earlier_price) AS median_cut_percent
FROM (
    SELECT *, lag(list_price) OVER (PARTITION BY listing_key ORDER BY row_id) AS earlier_price
    FROM typed_listings
    WHERE listing_key IS NOT NULL AND property_type = 'Residential'
)
WHERE list_price > 0 AND earlier_price > 0 AND list_price <> earlier_price
GROUP BY extract_month
