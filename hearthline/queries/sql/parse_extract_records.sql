SELECT
    line_id,
    file_name,
    record['listing_key'] AS listing_key,
    record['property_type'] AS property_type,
    record['list_office_name'] AS list_office_name,
    record['unparsed_address'] AS unparsed_address,
    record['public_remarks'] AS public_remarks,
    record['latitude'] AS latitude,
    record['longitude'] AS longitude,
    list_count(map_values(record)) AS filled_fields
FROM parsed_lines JOIN extract_files USING (file_id)
