-- `sales` with their outlier flags, by the fences of their own `segment`.
SELECT
    *,
    coalesce(close_price NOT BETWEEN price_fences[1] AND price_fences[2], false) AS close_price_outlier_flag,
    coalesce(living_area NOT BETWEEN area_fences[1] AND area_fences[2], false) AS living_area_outlier_flag,
    coalesce(days_on_market NOT BETWEEN days_fences[1] AND days_fences[2], false) AS days_on_market_outlier_flag,
    close_price_outlier_flag OR living_area_outlier_flag OR days_on_market_outlier_flag AS any_iqr_outlier_flag
FROM (
    SELECT
        *,
        quantile_cont(close_price, [0.25, 0.75]) OVER (PARTITION BY segment) AS price,
        [price[1] - 1.5 * (price[2] - price[1]), price[2] + 1.5 * (price[2] - price[1])] AS price_fences,
        quantile_cont(living_area, [0.25, 0.75]) OVER (PARTITION BY segment) AS area,
        [area[1] - 1.5 * (area[2] - area[1]), area[2] + 1.5 * (area[2] - area[1])] AS area_fences,
        quantile_cont(days_on_market, [0.25, 0.75]) OVER (PARTITION BY segment) AS days,
        [days[1] - 1.5 * (days[2] - days[1]), days[2] + 1.5 * (days[2] - days[1])] AS days_fences
    FROM sales
)
