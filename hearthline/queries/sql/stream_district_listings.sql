SELECT
    district_name,
    count(*) AS listing_rows,
    count(*) FILTER (NOT usable) AS unusable_rows,
    avg(list_price) FILTER (list_price > 0) AS mean_list_price
FROM located_listings
LEFT JOIN (
    SELECT row_id, min(district_name) AS district_name FROM listing_matches WHERE district_type = 'Unified' GROUP BY ALL
) USING (row_id)
WHERE property_type = 'Residential'
GROUP BY district_name
