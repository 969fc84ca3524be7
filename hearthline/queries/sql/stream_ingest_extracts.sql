SELECT
    line_id,
    dataset,
    extract_month,
    record['listing_key'] AS listing_key,
    record['county_or_parish'] AS county_or_parish,
    record['list_price'] AS list_price,
    record['close_price'] AS close_price
FROM chosen_records
WHERE record['property_type'] = 'Residential'
