SELECT *, coalesce(latitude BETWEEN 32.0 AND 42.1 AND longitude BETWEEN -124.5 AND -114.0, false) AS usable
FROM typed_listings
