SELECT
    listing_key,
    count(*) AS row_count,
    count(DISTINCT extract_month) AS extract_count,
    version_count,
    min(row_id) AS first_row_id,
    max(row_id) AS last_row_id,
    min(close_price) AS min_close_price,
    max(close_price) AS max_close_price
FROM typed_sales
JOIN (
    SELECT listing_key, count(*) AS version_count
    FROM (SELECT DISTINCT * EXCLUDE (row_id, extract_month) FROM sold_records)
    GROUP BY listing_key
) USING (listing_key)
GROUP BY listing_key, version_count
HAVING row_count > 1
