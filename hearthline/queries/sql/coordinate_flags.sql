SELECT
    row_id, latitude, longitude,
    missing_coordinates_flag, zero_coordinates_flag, positive_longitude_flag,
    implausible_coordinates_flag, invalid_coordinates_flag
FROM measured_sales
