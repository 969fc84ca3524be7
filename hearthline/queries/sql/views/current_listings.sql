SELECT * FROM (
    SELECT * FROM typed_listings
    WHERE listing_key IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY listing_key)
)
WHERE property_type = 'Residential' AND listing_contract_date IS NOT NULL
