SELECT row_id, feature_id, district_type, district_name
FROM located_listings LEFT JOIN listing_matches USING (row_id)
WHERE usable
