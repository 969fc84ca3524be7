SELECT
    row_id,
    CASE WHEN COLUMNS(* EXCLUDE (row_id)) NOT IN ({{null_tokens}}) THEN COLUMNS(* EXCLUDE (row_id)) END
FROM (
    SELECT row_id, listing_key, property_type, county_or_parish, close_price, list_office_name, public_remarks
    FROM sold_records
)
