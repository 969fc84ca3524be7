SELECT
    listing.row_id AS listing_row_id,
    sale.row_id AS sold_row_id,
    listing_key,
    floor(epoch(sale.close_date - listing.listing_contract_date) / 86400)::BIGINT AS days_to_close,
    listing.list_price,
    sale.close_price
FROM typed_listings AS listing JOIN cleaned_sales AS sale USING (listing_key)
WHERE listing.property_type = 'Residential'
    AND sale.close_date BETWEEN listing.listing_contract_date AND listing.listing_contract_date + INTERVAL 365 DAY
