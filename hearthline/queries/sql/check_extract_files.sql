SELECT
    dataset,
    extract_month,
    CASE from_fallback WHEN true THEN 'fallback' WHEN false THEN 'normal' ELSE 'missing' END AS status,
    file_name,
    CASE WHEN file_name IS NOT NULL THEN
        coalesce(array_to_string([name FOR name IN required IF NOT list_contains(kept_columns, name)], ', '), '')
    END AS missing_columns,
    record_count,
    short_records
FROM (
    SELECT extract_month, 'listing' AS dataset, ['property_type', 'listing_contract_date'] AS required
    FROM feed_months
    UNION ALL
    SELECT extract_month, 'sold', [
        'listing_key', 'property_type', 'county_or_parish', 'close_date', 'purchase_contract_date',
        'listing_contract_date', 'contract_status_change_date', 'close_price', 'list_price',
        'original_list_price', 'living_area', 'lot_size_acres', 'bedrooms_total', 'bathrooms_total_integer',
        'days_on_market', 'year_built', 'latitude', 'longitude'
    ]
    FROM feed_months
)
LEFT JOIN chosen_files USING (dataset, extract_month)
LEFT JOIN (
    SELECT file_id, count(line_id) AS record_count, count(*) FILTER (field_count < len(header)) AS short_records
    FROM chosen_files LEFT JOIN parsed_lines USING (file_id)
    GROUP BY file_id
) USING (file_id)
