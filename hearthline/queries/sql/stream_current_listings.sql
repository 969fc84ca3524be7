SELECT
    listing_key, row_id, extract_month, standard_status, list_price,
    count(*) OVER listing AS record_count,
    max(list_price) OVER listing AS highest_list_price
FROM typed_listings
WHERE listing_key IS NOT NULL
WINDOW listing AS (PARTITION BY listing_key)
QUALIFY row_id = max(row_id) OVER listing
