WITH listing AS (
    SELECT * FROM typed_listings
    WHERE listing_key IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY listing_key)
), sale AS (
    SELECT * FROM typed_sales
    WHERE listing_key IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY listing_key)
)
SELECT
    listing_key,
    listing.row_id AS listing_row_id,
    sale.row_id AS sold_row_id,
    CASE
        WHEN listing.row_id IS NULL THEN 'sale_without_listing'
        WHEN sale.row_id IS NULL THEN IF(standard_status = 'Closed', 'closed_without_sale', 'unsold')
        ELSE IF(standard_status = 'Closed', 'matched', 'sold_not_closed')
    END AS finding,
    CASE WHEN listing.row_id IS NOT NULL AND sale.row_id IS NOT NULL THEN concat_ws(
        ',',
        IF(listing.bedrooms_total <> sale.bedrooms_total, 'bedrooms_total', NULL),
        IF(listing.city <> sale.city, 'city', NULL),
        IF(listing.contract_status_change_date::DATE <> sale.contract_status_change_date::DATE,
            'contract_status_change_date', NULL),
        IF(listing.county_or_parish <> sale.county_or_parish, 'county_or_parish', NULL),
        IF(listing.latitude <> sale.latitude, 'latitude', NULL),
        IF(listing.list_office_name <> sale.list_office_name, 'list_office_name', NULL),
        IF(listing.list_price <> sale.list_price, 'list_price', NULL),
        IF(listing.listing_contract_date::DATE <> sale.listing_contract_date::DATE,
            'listing_contract_date', NULL),
        IF(listing.living_area <> sale.living_area, 'living_area', NULL),
        IF(listing.longitude <> sale.longitude, 'longitude', NULL),
        IF(listing.original_list_price <> sale.original_list_price, 'original_list_price', NULL),
        IF(listing.property_sub_type <> sale.property_sub_type, 'property_sub_type', NULL),
        IF(listing.property_type <> sale.property_type, 'property_type', NULL)
    ) END AS differing_fields
FROM listing FULL JOIN sale USING (listing_key)
