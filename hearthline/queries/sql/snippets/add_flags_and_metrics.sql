-- `typed_records` with every quality flag and market metric.
SELECT
    *,
    coalesce(listing_contract_date > close_date, false) AS listing_after_close_flag,
    coalesce(purchase_contract_date > close_date, false) AS purchase_after_close_flag,
    listing_after_close_flag OR purchase_after_close_flag
        OR coalesce(listing_contract_date > purchase_contract_date, false) AS negative_timeline_flag,
    coalesce(latitude BETWEEN 32.0 AND 42.1 AND longitude BETWEEN -124.5 AND -114.0, false) AS usable,
    latitude IS NULL OR longitude IS NULL AS missing_coordinates_flag,
    coalesce(latitude = 0 OR longitude = 0, false) AS zero_coordinates_flag,
    coalesce(longitude > 0, false) AS positive_longitude_flag,
    NOT missing_coordinates_flag AND NOT usable AS implausible_coordinates_flag,
    NOT usable AS invalid_coordinates_flag,
    coalesce(
        close_price <= 0 OR living_area <= 0 OR days_on_market < 0
        OR bedrooms_total < 0 OR bathrooms_total_integer < 0,
        false
    ) AS invalid,
    CASE WHEN original_list_price > 0 THEN close_price / original_list_price END AS price_ratio,
    price_ratio AS close_to_original_list_ratio,
    CASE WHEN living_area > 0 THEN close_price / living_area END AS price_per_sq_ft,
    year(close_date) AS close_year,
    month(close_date) AS close_month,
    strftime(close_date, '%Y-%m') AS yr_mo,
    floor(epoch(purchase_contract_date - listing_contract_date) / 86400)::BIGINT AS listing_to_contract_days,
    floor(epoch(close_date - purchase_contract_date) / 86400)::BIGINT AS contract_to_close_days
FROM typed_records
