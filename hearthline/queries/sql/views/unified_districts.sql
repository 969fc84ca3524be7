SELECT * FROM layer_features
WHERE file_name = '' AND district_type = 'Unified' AND district_name IS NOT NULL AND polygons IS NOT NULL
