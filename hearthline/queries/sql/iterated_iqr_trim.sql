-- Each pass carries its remaining sales as one list.
WITH RECURSIVE passes AS (
    SELECT
        0::BIGINT AS round_no,
        -1::BIGINT AS rows_in,
        NULL::DOUBLE[][] AS bounds,
        coalesce(list([close_price, living_area, days_on_market]), []) AS remaining
    FROM cleaned_sales
    UNION ALL
    SELECT
        round_no + 1,
        len(remaining),
        next_bounds,
        [
            sale FOR sale IN remaining
            IF len([i FOR i IN [1, 2, 3] IF sale[i] < next_bounds[i][1] OR sale[i] > next_bounds[i][2]]) = 0
        ]
    FROM (
        SELECT
            round_no,
            remaining,
            [[q[1] - 1.5 * (q[2] - q[1]), q[2] + 1.5 * (q[2] - q[1])] FOR q IN quartiles] AS next_bounds
        FROM (
            SELECT *, (
                SELECT [
                    quantile_cont(sale[1], [0.25, 0.75]),
                    quantile_cont(sale[2], [0.25, 0.75]),
                    quantile_cont(sale[3], [0.25, 0.75])
                ]
                FROM (SELECT unnest(remaining) AS sale FROM passes)
            ) AS quartiles
            FROM passes
            WHERE len(remaining) <> rows_in
        )
    )
)
SELECT
    round_no,
    rows_in,
    rows_in - len(remaining) AS rows_removed,
    bounds[1][1] AS close_price_lower,
    bounds[1][2] AS close_price_upper,
    bounds[2][1] AS living_area_lower,
    bounds[2][2] AS living_area_upper,
    bounds[3][1] AS days_on_market_lower,
    bounds[3][2] AS days_on_market_upper
FROM passes
WHERE round_no > 0
