SELECT
    listing_key,
    row_number() OVER versions AS version_no,
    standard_status,
    list_price,
    extract_month AS from_month,
    lead(extract_month) OVER versions AS to_month,
    list_price - lag(list_price) OVER versions AS price_change
FROM (
    SELECT * FROM typed_listings
    WHERE listing_key IS NOT NULL
    WINDOW records AS (PARTITION BY listing_key ORDER BY row_id)
    QUALIFY row_number() OVER records = 1
        OR standard_status IS DISTINCT FROM lag(standard_status) OVER records
        OR list_price IS DISTINCT FROM lag(list_price) OVER records
)
WINDOW versions AS (PARTITION BY listing_key ORDER BY row_id)
