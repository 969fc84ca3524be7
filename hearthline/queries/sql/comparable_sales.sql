WITH eligible AS (
    SELECT * FROM cleaned_sales WHERE usable AND close_date IS NOT NULL AND price_per_sq_ft IS NOT NULL
),
nearest AS (
    SELECT
        sale.row_id,
        other.row_id AS other_id,
        other.price_per_sq_ft AS other_price,
        round(2 * 6371000 * asin(sqrt(
            sin(radians(other.latitude - sale.latitude) / 2) ** 2
            + cos(radians(sale.latitude)) * cos(radians(other.latitude))
                * sin(radians(other.longitude - sale.longitude) / 2) ** 2
        )))::BIGINT AS metres
    FROM eligible AS sale
    JOIN eligible AS other ON other.latitude BETWEEN sale.latitude - 0.02 AND sale.latitude + 0.02
    WHERE epoch(sale.close_date - other.close_date) BETWEEN 1 AND 180 * 86400 AND metres <= 1600
    QUALIFY row_number() OVER (PARTITION BY sale.row_id ORDER BY metres, other_id) <= 5
)
SELECT
    row_id,
    count(other_id) AS comp_count,
    first(other_id ORDER BY metres, other_id) AS nearest_row_id,
    max(metres) AS farthest_m,
    median(other_price) AS comp_price_per_sq_ft,
    comp_price_per_sq_ft * living_area AS comp_value
FROM eligible LEFT JOIN nearest USING (row_id)
GROUP BY row_id, living_area
