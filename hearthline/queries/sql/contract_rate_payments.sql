SELECT
    * EXCLUDE (close_price),
    CASE WHEN weekly_rate > 0 THEN
        0.8 * close_price * (weekly_rate / 1200) / (1 - pow(1 + weekly_rate / 1200, -360))
    END AS monthly_payment
FROM (
    SELECT row_id, close_price, max(observed) AS rate_date, arg_max(rate, observed) AS weekly_rate
    FROM cleaned_sales
    LEFT JOIN (SELECT rate_date AS observed, avg(rate) AS rate FROM rate_observations GROUP BY ALL)
        ON purchase_contract_date BETWEEN observed AND observed + INTERVAL 14 DAY
    GROUP BY ALL
)
