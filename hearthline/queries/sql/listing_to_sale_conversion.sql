SELECT
    listing.county_or_parish,
    strftime(listing.listing_contract_date, '%Y-%m') AS listing_month,
    count(*) AS listing_count,
    count(sale.row_id) AS sold_count,
    sold_count / listing_count * 100 AS conversion_percent,
    median(floor(epoch(sale.close_date - listing.listing_contract_date) / 86400)) AS median_days_to_close,
    median(sale.close_price / listing.original_list_price) FILTER (listing.original_list_price > 0)
        AS median_close_to_ask
FROM current_listings AS listing
LEFT JOIN (SELECT * FROM cleaned_sales QUALIFY row_id = max(row_id) OVER (PARTITION BY listing_key)) AS sale
    USING (listing_key)
GROUP BY 1, 2
